"""Predefined queries. Each takes a SparkSession and a folder of feeds, and returns a DataFrame.

Queries that run a job write its output to a new folder under the session's checkpoint directory. To keep a job's
tables, call the job directly with your own output folder. Most queries also have a reference SQL implementation under
`sql/`; see `definitions`.
"""
