"""Results partitioned by site, so that rerunning one site does not affect the others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from dueline.operators.relational import with_columns, union_by_name
from dueline.session import get_shuffle_partitions

# The partition value is the site name, or its hash if the name may be invalid on some file systems.
_PARTITION_NAME = r"IF(folder RLIKE r'\A[A-Za-z0-9][\w-]{0,99}\z', folder, concat('-', sha2(folder, 256)))"


@dataclass(frozen=True)
class SitePartitions:
    """One Parquet partition per site, holding each ``kind`` of result or the site's rejection reasons.

    All kinds share one table and every site has a marker row, so a dynamic partition overwrite
    always replaces all of a site's previous results, even if the new results are empty.
    """

    spark: SparkSession
    path: str

    def write(
        self,
        sites: DataFrame,
        problems: DataFrame,
        results: Mapping[str, DataFrame],
        order: Sequence[str],
    ) -> None:
        tables_by_kind = {"site": sites, **results, "problem": problems}
        rows = union_by_name(
            with_columns(table, kind=f"'{kind}'", site=_PARTITION_NAME)
            for kind, table in tables_by_kind.items()
        )
        # Range partitioning spreads both a large site's rows and the file-open cost of small sites across tasks.
        sort_keys = ["site", *map(asc_nulls_last, order)]
        sorted_rows = rows.repartitionByRange(
            get_shuffle_partitions(self.spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        writer = sorted_rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy="site")

    def read(self, kind: str, columns: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.parquet(self.path)
            .filter(f"kind = '{kind}'")
            .select("folder", *columns)
        )

    def rejections(self) -> DataFrame:
        return self.read("problem", ["table_name", "problem", "column_name"])
