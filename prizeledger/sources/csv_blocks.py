"""Record boundary detection for parallel reads of CSV files whose quoted fields may contain line breaks.

A task cannot tell whether its block (file split) starts inside a quoted field. A boundary pass therefore summarizes
each block in one row covering both cases, and the summaries are chained to resolve the actual quote state. Each task
then assembles its own records. Only records that span block boundaries are shuffled and materialized.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prizeledger.operators.joins import lookup
from prizeledger.operators.ordering import add_positions
from prizeledger.schemas import empty_dataframe
from prizeledger.session import materialize, run_with_metrics
from prizeledger.sources import csv_syntax

# Key of a block, the file split read by one task. Each line has a unique `place` ID that increases within its block.
BLOCK = ["file", "block"]

# Records contained in a block share run ID -1. Each boundary record is its own run, with its `place` as the ID.
RUN_COLUMN = "run"

# A record larger than this is assumed to contain an unclosed quote.
MAX_RECORD_BYTES = 64 << 20

# Broadcast threshold for block metadata, enough for roughly 100 TB of input files.
_BROADCAST_BYTES = 512 << 20
_BLOCK_ROW_BYTES = 200

# Whether a line or block ends inside quotes, given that it starts outside or inside quotes, respectively.
_QUOTE_STATE_COLUMNS = ["if_outside", "if_inside"]
_RECORD_COLUMNS = [*BLOCK, "place", "text", "if_outside"]

_RECORD_TOO_LONG_MESSAGE = (
    "A CSV record is longer than {} bytes. Probably a quote is never closed."
)


class IndexedCsvFiles:
    """CSV files with the block metadata computed by the boundary pass."""

    def __init__(
        self,
        spark: SparkSession,
        paths: str | list[str],
        max_record_bytes: int = MAX_RECORD_BYTES,
    ):
        self._lines = _lines(spark, paths)
        self._max_record_bytes = max_record_bytes
        self._blocks, metrics = run_with_metrics(
            _resolve_block_states(_summarize_blocks(self._lines)),
            materialize,
            line_breaks=F.count_if("has_line_breaks"),
            edges=F.count_if("has_edges"),
            bytes=F.sum(
                F.octet_length(F.concat_ws("", "file", "header.text"))
                + _BLOCK_ROW_BYTES
            ),
        )
        self._has_line_breaks = metrics["line_breaks"] > 0
        self._is_small = metrics["bytes"] <= _BROADCAST_BYTES
        self._edges = materialize(self._edge_records()) if metrics["edges"] else None

    def records(self, **header_exprs: Column) -> DataFrame:
        """Return each ``record`` without its line ending, along with its block, run and ``place`` columns.

        Headers and empty lines are skipped. ``header_exprs`` are additional columns, evaluated once per block
        from ``names``, the array of header fields.
        """
        headers_df = self._layouts().withColumns(header_exprs).drop("names")
        if self._has_line_breaks:
            headers_df = materialize(headers_df) if self._edges else headers_df
            interior_df = self._with(
                self._joined(self._blocks, "left"), headers_df
            ).where(~_is_edge())
        else:
            interior_df = self._with(
                self._lines.withColumn("if_outside", F.lit(False)), headers_df
            )
        records_df = interior_df.withColumn(RUN_COLUMN, F.lit(-1).cast("long"))
        if self._edges:
            records_df = records_df.unionByName(
                self._with(self._edges, headers_df).withColumn(
                    RUN_COLUMN, F.col("place")
                ),
                True,
            )
        header_line_id = F.coalesce(
            "header_place",
            F.raise_error("The files are split otherwise than in their first pass."),
        )
        return (
            records_df.withColumn(
                "record",
                _strip_line_ending(F.col("place"), F.col("text"), F.col("if_outside")),
            )
            .where(~F.col("place").eqNullSafe(header_line_id) & (F.col("record") != ""))
            .select(*BLOCK, RUN_COLUMN, "place", "record", *header_exprs)
        )

    def any_header_has(self, name: str) -> bool:
        """Return whether any file's header contains the column ``name``."""
        return not self._layouts().where(F.array_contains("names", name)).isEmpty()

    def numbered(self, records_df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number in file order to all rows of :meth:`records`, which may have extra columns.

        Each run is already ordered within its task, so only per-run counts are shuffled. A block has at most three
        runs: the boundary record that ends in it, its interior records, and a record with an unclosed quote at EOF.
        """
        if not self._is_small:
            return add_positions(records_df, [*BLOCK, "place"]).withColumn(
                name, F.col("position")
            )
        with_offsets_df = _number_records(records_df, name).join(
            F.broadcast(self._shifts), [*BLOCK, RUN_COLUMN], "left"
        )
        return with_offsets_df.withColumn(name, F.col(name) + F.col("shift")).drop(
            "shift"
        )

    @cached_property
    def _shifts(self) -> DataFrame:
        """Per-run offsets that convert local sequence numbers to global row numbers, without parsing any fields."""
        grouped_by_run = _number_records(self.records(), "serial").groupBy(
            *BLOCK, RUN_COLUMN
        )
        run_stats_df = grouped_by_run.agg(
            F.count("*").alias("records"),
            F.max("serial").alias("last"),
            F.min("place").alias("place"),
        )
        running_total = F.sum("records").over(Window.orderBy(*BLOCK, "place"))
        return materialize(
            run_stats_df.select(
                *BLOCK, RUN_COLUMN, (running_total - F.col("last")).alias("shift")
            )
        )

    def _with(
        self, rows: DataFrame, metadata_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        return (
            rows.join(F.broadcast(metadata_df), BLOCK, how)
            if self._is_small
            else lookup(rows, metadata_df, BLOCK, how)
        )

    def _layouts(self) -> DataFrame:
        """Return, per block, the line ID and ``names`` of the file's header and the ``unterminated`` line's ID."""
        blocks_df, header = self._blocks, F.col("header")
        if self._edges:
            assembled_df = self._edges.select(
                F.col("first").alias("header_place"),
                F.struct(*_RECORD_COLUMNS[2:]).alias("whole"),
            )
            blocks_df = lookup(blocks_df, assembled_df, "header_place", "left")
            header = F.coalesce("whole", "header")
        header_text = _strip_line_ending(
            header["place"], header["text"], header["if_outside"]
        )
        parsed_df = blocks_df.withColumn("text", header_text).withColumn(
            "names", csv_syntax.cells(F.col("text"))
        )
        return parsed_df.select(
            *BLOCK,
            header["place"].alias("header_place"),
            "edge_place",
            "unterminated",
            "names",
        )

    def _edge_records(self) -> DataFrame:
        """Assemble the boundary records: those open at the start or end of a block, plus multiline headers."""
        records_df = self._joined(self._blocks.where("has_edges"), "inner")
        fragments_df = self._with(
            records_df, self._blocks.select(*BLOCK, "edge_place")
        ).where(_is_edge())
        record_start = F.last(
            F.when(~F.col("continues"), F.col("first")), ignorenulls=True
        )
        record_bytes = F.sum(F.octet_length("text")).over(
            Window.partitionBy("file", "opening")
        )
        size_check = F.assert_true(
            F.col("size") <= self._max_record_bytes,
            _RECORD_TOO_LONG_MESSAGE.format(self._max_record_bytes),
        )
        return (
            fragments_df.withColumn(
                "opening",
                record_start.over(Window.partitionBy("file").orderBy("block", "place")),
            )
            .withColumn("size", record_bytes)
            .where(size_check.isNull())
            .groupBy("file", F.col("opening").alias("first"))
            .agg(
                F.sort_array(F.collect_list(F.struct(*_RECORD_COLUMNS[1:]))).alias(
                    "parts"
                )
            )
            .withColumn(
                "whole",
                F.element_at("parts", -1).withField(
                    "text", F.array_join("parts.text", "\n")
                ),
            )
            .select("file", "first", "whole.*")
        )

    def _joined(self, blocks_df: DataFrame, how: str) -> DataFrame:
        block_starts_df = blocks_df.select(
            *BLOCK, F.col("first").alias("block_first"), "begins_inside"
        )
        lines_df = self._with(self._lines, block_starts_df, how)
        ordered_df = (
            lines_df
            if self._is_small
            else lines_df.repartition(*BLOCK).sortWithinPartitions("place")
        )
        return _join_lines(ordered_df, self._max_record_bytes)


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read all lines with their ``place`` IDs and :data:`_QUOTE_STATE_COLUMNS`.

    File splits depend on the configs of the reading session and on the number of cores available at the time.
    A dedicated session pins both, so every pass over the lines sees the same blocks and line IDs.
    """
    reader_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    if reader_session.conf.get("spark.sql.files.minPartitionNum", None) is None:
        reader_session.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    lines_df = reader_session.read.text(
        paths, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "_metadata.file_size",
        "octet_length(value) + 1L AS bytes",
        "make_valid_utf8(value) AS text",
    )
    quote_states = {
        name: csv_syntax.ends_inside_quotes(F.col("text"), name == "if_inside")
        for name in _QUOTE_STATE_COLUMNS
    }
    return (
        empty_dataframe(spark, lines_df.schema)
        .union(lines_df)
        .withColumns(quote_states)
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Aggregate lines into one summary row per block.

    Each line preserves, toggles or resets the quote state, so the last reset and later toggles determine the result.
    """
    aggregations = {
        "first": "min(place)",
        "last": "max(place)",
        "bytes": "sum(bytes)",
        "header": r"min_by(struct(place, text, if_outside), if(text IN ('', '\r'), NULL, place))",
        "has_line_breaks": "any(if_outside)",
        # Encode the last line that resets the quote state as 2 * line ID + new state.
        "setting": "max(if(if_outside = if_inside, 2 * place + int(if_outside), NULL))",
        "flips": "collect_list(if(if_outside AND NOT if_inside, 2 * place, NULL))",
    }
    blocks_df = lines.groupBy(*BLOCK, "file_size").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()]
    )
    toggle_count = "size(filter(flips, flip -> flip > coalesce(setting, -1)))"
    state_exprs = [
        f"(coalesce(setting, {initial_state}) + {toggle_count}) % 2 = 1 AS {name}"
        for initial_state, name in enumerate(_QUOTE_STATE_COLUMNS)
    ]
    return blocks_df.selectExpr("* EXCEPT (setting, flips)", *state_exprs)


def _resolve_block_states(blocks_df: DataFrame) -> DataFrame:
    """Propagate quote state across each file's blocks, and attach the file's header and unterminated last line ID."""
    running_window = "OVER (PARTITION BY file ORDER BY block)"
    file_window = "OVER (PARTITION BY file ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    last_reset = f"last(if(if_outside = if_inside, int(if_outside) + flips, NULL)) IGNORE NULLS {running_window}"
    # The byte counts assume a line feed after every line and exclude the 3-byte byte-order mark.
    lacks_trailing_newline = f"file_size - sum(bytes) {file_window} IN (-1, 2)"
    empty_header = "struct(-1L AS place, '' AS text, false AS if_outside)"
    return (
        blocks_df.selectExpr(
            "*", f"count_if(if_outside AND NOT if_inside) {running_window} AS flips"
        )
        .selectExpr("*", f"(coalesce({last_reset}, 0) + flips) % 2 = 1 AS ends_inside")
        .selectExpr(
            "* EXCEPT (header)",
            f"lag(ends_inside, 1, false) {running_window} AS begins_inside",
            f"coalesce(first(header) IGNORE NULLS {file_window}, {empty_header}) AS header",
            f"if({lacks_trailing_newline}, last(last) {file_window}, NULL) AS unterminated",
        )
        .selectExpr(
            *BLOCK,
            "first",
            "begins_inside",
            "has_line_breaks",
            "header",
            "unterminated",
            "header.place AS header_place",
            "if(header.if_outside, header.place, -1) AS edge_place",
            "begins_inside OR ends_inside OR edge_place BETWEEN first AND last AS has_edges",
        )
    )


def _number_records(records_df: DataFrame, name: str) -> DataFrame:
    """Assign consecutive sequence numbers within each run. The numbers are deterministic across passes."""
    return records_df.withColumn(
        name,
        F.when(F.col(RUN_COLUMN) < 0, F.monotonically_increasing_id()).otherwise(0),
    )


def _is_edge() -> Column:
    return (
        F.col("continues")
        | F.col("if_outside")
        | F.col("first").eqNullSafe(F.col("edge_place"))
    )


def _join_lines(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate lines into records within each block. Each record takes the ``place`` of its last line.

    ``continues`` marks a record that started in an earlier block, and ``if_outside`` one that leaves a quote open.
    No built-in function carries state across rows without a shuffle, so this step uses ``mapInArrow``.
    """
    error_message = _RECORD_TOO_LONG_MESSAGE.format(max_record_bytes)

    def assemble_records(chunk: pa.Table, begins_inside: bool) -> tuple[pa.Table, int]:
        """Return the records in consecutive lines of one block, and the row index where the last record starts."""
        if_outside = chunk["if_outside"].to_numpy()
        if_inside = chunk["if_inside"].to_numpy()
        toggle_counts = np.cumsum(if_outside & ~if_inside)
        last_reset = np.maximum.accumulate(
            np.where(if_outside == if_inside, np.arange(len(chunk)), -1)
        )
        in_quotes = (
            np.where(
                last_reset < 0, begins_inside, (if_outside + toggle_counts)[last_reset]
            )
            + toggle_counts
        ) % 2 == 1
        offsets = np.flatnonzero(np.concatenate([[True], ~in_quotes[:-1], [True]]))
        columns = {
            **{
                name: chunk[name].take(offsets[1:] - 1)
                for name in ("file", "block", "place")
            },
            "first": chunk["place"].take(offsets[:-1]),
            "text": pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, chunk["text"].combine_chunks()),
                "\n",
            ),
            "if_outside": in_quotes[offsets[1:] - 1],
            "continues": (offsets[:-1] == 0) & begins_inside,
        }
        return pa.table(columns), offsets[-2]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the lines of the last record, since it may continue in the next batch.
        buffered, begins_inside = None, False
        for batch in batches:
            is_block_start = pc.equal(batch["place"], batch["block_first"]).fill_null(
                False
            )
            chunk_starts = sorted({0, *pc.indices_nonzero(is_block_start).to_pylist()})
            for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
                chunk = pa.table(batch[start:end])
                if buffered and not is_block_start[start].as_py():
                    chunk = pa.concat_tables([buffered, chunk])
                else:
                    yield from (
                        assemble_records(buffered, begins_inside)[0].to_batches()
                        if buffered
                        else ()
                    )
                    begins_inside = bool(batch["begins_inside"][start].as_py())
                records, last_record_start = assemble_records(chunk, begins_inside)
                if pc.max(pc.binary_length(records["text"])).as_py() > max_record_bytes:
                    raise ValueError(error_message)
                yield from records[:-1].to_batches()
                buffered = chunk[last_record_start:]
                begins_inside = begins_inside and last_record_start == 0
        yield from (
            assemble_records(buffered, begins_inside)[0].to_batches()
            if buffered
            else ()
        )

    schema = "file string, block long, place long, first long, text string, if_outside boolean, continues boolean"
    return lines.drop("file_size", "bytes").mapInArrow(process_batches, schema)


def _strip_line_ending(
    place: Column, text: Column, has_unclosed_quote: Column
) -> Column:
    """Strip the CR of a CRLF line ending. A record with an unclosed quote keeps the file's final line feed."""
    return (
        F.when(place == F.col("unterminated"), text)
        .when(has_unclosed_quote, F.concat(text, F.lit("\n")))
        .when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
    )
