"""A persistent ingestion ledger that tracks the contents and outcome of each delivery in an inbox.

A *delivery* is a file or subdirectory of the inbox. Change detection has two steps. Paths, sizes and modification times
give a metadata fingerprint (`stamp`) without opening any file. Only if it changed are files read for a content `digest`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quickhook.functions.expressions import aggregate, derive, project
from quickhook.sources.files import exact_path, find, get_qualified_path
from quickhook.sources.schemas import Schema, to_ddl
from quickhook.sources.scratch import checkpoint
from quickhook.sources.tables import create_append_writer

LEDGER_SCHEMA: Schema = {
    "load_number": "int",
    "delivery": "string",
    "stamp": "bigint",
    "digest": "string",
    "reason": "string",
    "days": "array<date>",
}


@dataclass(frozen=True)
class IngestionLedger:
    """One record per delivery state seen by a load, with the `days` it covers and any rejection `reason`.

    The ledger is append-only, and records are retained after their source files are deleted.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all ledger records."""
        return self.spark.read.schema(to_ddl(LEDGER_SCHEMA)).parquet(
            *[self.path] if find(self.spark, self.path) else []
        )

    def latest(self) -> DataFrame:
        """Return the latest record for each delivery."""
        latest_records = aggregate(
            self.read(),
            ["delivery"],
            record=f"max_by(struct({', '.join(LEDGER_SCHEMA)}), load_number)",
        )
        return latest_records.select("record.*")

    def history(self) -> DataFrame:
        """Summarize every recorded delivery by its name in the inbox: `n_versions`, `n_refusals`, the load numbers
        of its first and last versions, and the latest `reason` and `n_days`.

        Touching a file or resending it unchanged doesn't create a new version. `last_refusal` is retained after a fix.
        """
        digest_changed = "digest IS DISTINCT FROM lag(digest) OVER (PARTITION BY delivery ORDER BY load_number)"
        summary = aggregate(
            derive(self.read(), is_version=digest_changed).filter("is_version"),
            ["delivery"],
            n_versions="count(*)",
            n_refusals="count(reason)",
            first_load="min(load_number)",
            last_load="max(load_number)",
            n_days="max_by(size(days), load_number)",
            reason="max_by(reason, load_number)",
            last_refusal="max_by(reason, load_number) FILTER (WHERE reason IS NOT NULL)",
        )
        # File URIs leave plus signs unescaped, and `url_decode` would turn them into spaces.
        return derive(
            summary,
            delivery="url_decode(replace(substring_index(delivery, '/', -1), '+', '%2B'))",
        )

    def survey(self, inbox: str) -> DataFrame:
        """List the deliveries currently in the inbox, with their `files`, `stamp`, `digest` and latest ledger record.

        `is_touched` flags a stamp that differs from the ledger's, and `is_new` a digest that does. Hidden and
        zero-byte files are ignored.
        """
        listing = self.spark.read.load(
            inbox, format="binaryFile", recursiveFileLookup=True
        )
        files = derive(
            derive(listing, file="_metadata.file_path"),
            delivery=self.delivery_of(inbox),
        )
        fingerprint_expr = "bit_xor(xxhash64(file, length, modificationTime))"
        current = aggregate(
            files, ["delivery"], files="collect_list(file)", stamp=fingerprint_expr
        )
        previous = self.latest().withColumnsRenamed(
            {"stamp": "old_stamp", "digest": "old_digest"}
        )
        compared = checkpoint(
            derive(
                current.join(previous, "delivery", "left"),
                is_touched="NOT stamp <=> old_stamp",
            )
        )
        file_digests = derive(
            self._file_digests(get_delivery_paths(compared.filter("is_touched"))),
            delivery=self.delivery_of(inbox),
        )
        digests = aggregate(
            file_digests,
            ["delivery"],
            digest="sha2(array_join(sort_array(collect_list(digest)), ' '), 256)",
        )
        with_digests = derive(
            compared.join(digests, "delivery", "left"),
            digest="coalesce(digest, old_digest)",
        )
        return checkpoint(
            derive(with_digests, is_new="NOT digest <=> old_digest").drop(
                "old_stamp", "old_digest"
            )
        )

    def add(self, deliveries: DataFrame) -> None:
        """Record one load. Call this after the load's other writes, so an interrupted load's deliveries are retried."""
        (load_number,) = (
            self.read().selectExpr("coalesce(max(load_number), 0) + 1").first()
        )
        create_append_writer(
            project(deliveries, LEDGER_SCHEMA, load_number=str(load_number)).hint(
                "rebalance"
            )
        ).parquet(self.path)

    def delivery_of(self, inbox: str) -> str:
        """Return a SQL expression that extracts the delivery URI from the `file` column."""
        return f"substring_index(file, '/', {get_qualified_path(self.spark, inbox).rstrip('/').count('/') + 2})"

    def _file_digests(self, paths: list[str]) -> DataFrame:
        """Compute a Fletcher-style checksum per file: the sum of its line hashes, and the sum weighted by line number.

        The checksum is order-sensitive, yet can be combined across the splits of an arbitrarily large file.
        """
        if not paths:
            return self.spark.range(0).selectExpr("'' AS file", "'' AS digest")
        lines = self.spark.read.text(paths, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "CAST(xxhash64(value) AS decimal(19)) AS hashed",
            f"monotonically_increasing_id() % {2**33} AS place",
        )
        split_aggs = {
            "n": "count(*)",
            "first": "min(place)",
            "plain": "sum(hashed)",
            "weighted": "sum(hashed * place)",
        }
        splits = aggregate(lines, ["file", "start"], **split_aggs)
        with_offsets = derive(
            splits, shift="sum(n) OVER (PARTITION BY file ORDER BY start) - n - first"
        )
        return aggregate(
            with_offsets,
            ["file"],
            digest="concat_ws(',', sum(n), sum(plain), sum(weighted + shift * plain))",
        )


def get_delivery_paths(deliveries: DataFrame) -> list[str]:
    """Collect the deliveries' glob-escaped file paths. Spark needs such a list on the driver to plan any scan."""
    return [
        exact_path(file)
        for (file,) in deliveries.selectExpr("explode(files)").collect()
    ]
