"""Dictionary encoding of ids of any type as dense 32-bit codes, for consumers that require them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.matrix import SIDES
from factorloom.plans.concurrency import map_concurrently
from factorloom.plans.lineage import materialize, write_table
from factorloom.plans.skew import add_group_position, lookup_join
from factorloom.sources.filesystem import child


@dataclass(frozen=True)
class IndexedMatrix:
    """Ratings with encoded ids, plus the user and item dictionaries."""

    ratings: DataFrame
    dictionaries: dict[str, DataFrame]

    def decode(self) -> DataFrame:
        """Return the ratings with their original ids restored."""
        return _remap_ids(self.ratings, self.dictionaries, "code", "name")


def dictionary(ratings: DataFrame, side: str) -> DataFrame:
    """Map each id of ``side`` (``name``) to its row count (``entries``) and its ``code``.

    Codes are assigned from 0 in sorted id order, so they depend only on the set of ids.
    """
    id_counts = ratings.groupBy(F.col(side).alias("name")).agg(
        F.count("*").alias("entries")
    )
    id_counts = materialize(id_counts.selectExpr(f"'{side}' AS side", "*"))
    overflow_error = f"raise_error('too many {side} ids for 32-bit codes')"
    return add_group_position(id_counts, ["side"], ["name"], "code").withColumn(
        "code", F.expr(f"if(code < {2**31}, int(code), {overflow_error})")
    )


def index_ratings(ratings: DataFrame, output_dir: str) -> IndexedMatrix:
    """Write both dictionaries and the encoded ratings under the new directory ``output_dir``."""

    def write_dictionary(side: str) -> DataFrame:
        return write_table(dictionary(ratings, side), child(output_dir, f"{side}_ids"))

    dictionaries = dict(
        zip(SIDES, map_concurrently(ratings.sparkSession, write_dictionary, SIDES))
    )
    encoded = _remap_ids(ratings, dictionaries, "name", "code")
    return IndexedMatrix(
        write_table(encoded, child(output_dir, "ratings.parquet")), dictionaries
    )


def _remap_ids(
    ratings: DataFrame,
    dictionaries: dict[str, DataFrame],
    source_col: str,
    target_col: str,
) -> DataFrame:
    remapped = ratings
    for side, dictionary_df in dictionaries.items():
        id_map = dictionary_df.selectExpr(
            f"{source_col} AS {side}", f"{target_col} AS _translation"
        )
        remapped = lookup_join(remapped, id_map, side, keys_from=ratings)
        remapped = remapped.withColumn(side, F.col("_translation")).drop("_translation")
    return remapped.select(ratings.columns)
