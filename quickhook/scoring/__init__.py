"""Transform scored candidates into decisions, game metrics, percentiles and messages."""
