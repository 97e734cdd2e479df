"""Assign dense ids to wide rows using a bitmap rank index on their keys instead of a global sort.

A row's id is the number of keys less than or equal to its own. Each range of 64 consecutive keys maps to one bitmap
*word*, stored with the count of preceding keys, so only the words need sorting. If the index can be broadcast, the
rows get their ids without a shuffle; otherwise a regular join is used. Large indexes are broadcast as *pages* of 64
consecutive words, which use much less memory than one row per word.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.operators.ordering import add_dense_ids, add_running_total
from prizeledger.session import materialize, run_with_metrics

_WORD_BITS = 6

# Up to this many words, Spark broadcasts the index automatically.
UNPAGED_WORDS = 200_000

# A full page takes a kilobyte, so this is tens of megabytes and covers up to 268 million keys.
BROADCAST_PAGES = 1 << 16


@dataclass(frozen=True)
class KeyRanks:
    """A rank index on the integer column ``key`` of stored ``keys``. ``words`` is None for null or duplicate keys."""

    keys: DataFrame
    key: str
    words: DataFrame | None
    pages: DataFrame | None = None

    @classmethod
    def of(cls, keys: DataFrame, key: str, spread: int) -> "KeyRanks":
        """Index keys that are at most ``spread`` apart. Keys are aggregated into words map-side, before the shuffle."""
        bit_mask = _bit_mask(key)
        words = keys.groupBy(_word(key).alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits"), F.count("*").alias("_keys")
        )
        cumulative_df = add_running_total(
            words,
            "_word",
            F.col("_keys"),
            "_through",
            spread=(spread >> _WORD_BITS) + 1,
        )

        def materialize_index(rows: DataFrame) -> DataFrame:
            return materialize(
                rows.selectExpr("_word", "_bits", "_through - _keys AS _before")
            )

        collision_count = F.expr("count_if(NOT bit_count(_bits) <=> _keys)")
        index_df, metrics = run_with_metrics(
            cumulative_df,
            materialize_index,
            clashes=collision_count,
            words=F.count("*"),
        )
        if metrics["clashes"]:
            return cls(keys, key, None)
        return cls(
            keys,
            key,
            index_df,
            _build_bitmap_pages(index_df) if metrics["words"] > UNPAGED_WORDS else None,
        )

    def numbered(self, rows: DataFrame, name: str = "id") -> DataFrame:
        """Assign consecutive ids from 1 in key order. ``rows`` must have exactly the indexed keys.

        A bitmap cannot distinguish rows that share a key, so duplicate or null keys fall back to a full sort.
        """
        if self.words is None:
            return add_dense_ids(rows, self.key, name=name, keys=self.keys)
        if self.pages is None:
            joined_df = rows.join(self.words, _word(self.key) == F.col("_word"), "left")
        else:
            word_columns = {
                field: F.element_at(field, _count_bits_up_to("_word", "_present"))
                for field in ("_bits", "_before")
            }
            joined_df = (
                rows.withColumn("_word", _word(self.key))
                .join(F.broadcast(self.pages), _word("_word") == F.col("_page"), "left")
                .withColumns(word_columns)
                .drop("_page", "_present")
            )
        return joined_df.withColumn(
            name, F.col("_before") + _count_bits_up_to(self.key, "_bits")
        ).drop(*self.words.columns)


def _build_bitmap_pages(words: DataFrame) -> DataFrame | None:
    """Group words into sorted pages with a presence bitmap. Return None if there are too many pages to broadcast."""
    sorted_words = F.sort_array(F.collect_list(F.struct("_word", "_bits", "_before")))
    array_columns = [sorted_words[field].alias(field) for field in ("_bits", "_before")]
    pages_df = words.groupBy(_word("_word").alias("_page")).agg(
        F.bit_or(_bit_mask("_word")).alias("_present"), *array_columns
    )
    materialized_df, metrics = run_with_metrics(
        pages_df, materialize, pages=F.count("*")
    )
    return materialized_df if metrics["pages"] <= BROADCAST_PAGES else None


def _bit_mask(key: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), _bit_offset(key))


def _count_bits_up_to(key: str, bitmap_col: str) -> Column:
    return F.bit_count(
        F.call_function("shiftleft", F.col(bitmap_col), 63 - _bit_offset(key))
    )


def _word(key: str) -> Column:
    return F.shiftright(key, _WORD_BITS)


def _bit_offset(key: str) -> Column:
    return F.col(key).bitwiseAND(63).cast("int")
