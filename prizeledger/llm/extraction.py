"""Extract the main text of web pages using per-host wrapper induction.

Pages are reduced to skeletons (tags and text checksums), and only the skeletons are shuffled. Each host's distinct
skeletons are generalized in groups of bounded size, and the partial wrappers are tree-reduced to a single one.
Grouping and ordering depend only on the skeletons, so wrappers are unaffected by duplicates or partitioning.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.numbers import quotient, ceil_div
from prizeledger.llm import wrappers
from prizeledger.llm.articles import ArticleExtractor
from prizeledger.llm.batches import iter_chunks, lengths_to_offsets
from prizeledger.llm.columns import url_host, sanitize_utf8
from prizeledger.llm.markup import collect_name_hashes, parse, assign_element_kinds
from prizeledger.operators.joins import lookup
from prizeledger.session import materialize

# Each task generalizes about GROUP_BYTES of a host's skeletons, or up to FAN_IN of its partial wrappers.
GROUP_BYTES = 1 << 20
FAN_IN = 32


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` (see :mod:`wrappers`) per ``host`` from its distinct ``pages`` (``url``, ``html``)."""
    skeletons = materialize(_extract_skeletons(pages).distinct())
    hosts = materialize(_summarize_host_templates(skeletons))
    samples = lookup(skeletons, hosts.select("host", "groups"), "host").select(
        "host",
        "groups",
        F.pmod(F.xxhash64("sample"), "groups").alias("group"),
        "sample",
    )
    partial_wrappers = _generalize_samples(
        lookup(_collect_samples(samples), hosts.select("host", "names"), "host")
    )
    max_groups = hosts.agg(F.max("groups")).first()[0] or 1
    while max_groups > 1:
        parent_group_cols = {
            "group": quotient(F.col("group"), FAN_IN),
            "groups": ceil_div(F.col("groups"), FAN_IN),
        }
        partial_wrappers = _generalize_samples(
            _collect_samples(partial_wrappers.withColumns(parent_group_cols))
        )
        max_groups = -(-max_groups // FAN_IN)
    return partial_wrappers.select("host", F.col("sample").alias("wrapper"))


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text is the article and its title, excluding menus, headers, footers, sidebars, notices, ads, forms and
    comments. Character references are decoded, and blocks and words are separated by single spaces.

    Wrappers are inferred from ``pages`` unless ``host_wrappers`` is given. A page whose host is null or has no
    wrapper is used as its own wrapper. There is no limit on page length or nesting depth, and null or empty HTML
    yields an empty string. Duplicate rows are preserved and do not affect the extracted text. Empty input yields
    empty output, and extra columns are ignored. If page sections tie on amount of content, the first is chosen.
    """
    host_wrappers = (
        materialize(infer_wrappers(pages)) if host_wrappers is None else host_wrappers
    )

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for serialized_wrapper, host_pages in zip(batch["wrapper"], batch["pages"]):
                extractor = ArticleExtractor(
                    wrappers.loads(serialized_wrapper.as_py())
                    if serialized_wrapper.is_valid
                    else None
                )
                texts += map(
                    extractor.main_text, host_pages.values.field("html").to_pylist()
                )
            rows = pa.RecordBatch.from_struct_array(batch["pages"].flatten())
            yield rows.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    schema = pages.select("page_id", "url").schema.toNullable().add("text", "string")
    return lookup(
        _batch_pages_by_host(pages), host_wrappers, "host", "left"
    ).mapInArrow(extract, schema)


def _extract_skeletons(pages: DataFrame) -> DataFrame:
    """Return each page's ``host``, hashed ``names`` and serialized text-free skeleton as ``sample``."""

    def build_skeletons(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html"):
            parsed = map(parse, chunk["html"].to_pylist())
            names, samples = zip(
                *[
                    (sorted(collect_name_hashes(page)), wrappers.dumps(page))
                    for page in parsed
                ]
            )
            columns = [
                chunk["host"],
                pa.array(names, pa.list_(pa.int64())),
                pa.array(samples),
            ]
            yield pa.record_batch(columns, names=["host", "names", "sample"])

    pages_with_host = pages.select(
        url_host("url").alias("host"), sanitize_utf8("html")
    ).where("host != '' AND html != ''")
    return pages_with_host.mapInArrow(
        build_skeletons, "host string, names array<long>, sample string"
    )


def _summarize_host_templates(skeletons: DataFrame) -> DataFrame:
    """Return each host's number of ``groups`` and its template ``names`` (at most 20 times the mean per page)."""
    host_sizes = skeletons.groupBy("host").agg(
        F.count("*").alias("pages"),
        ceil_div(F.sum(F.octet_length("sample")), GROUP_BYTES).alias("groups"),
    )
    name_counts = (
        skeletons.select("host", F.explode("names").alias("name"))
        .groupBy("host", "name")
        .count()
    )
    common_names = lookup(name_counts, host_sizes, "host").where(
        wrappers.is_common(F.col("count"), F.col("pages"))
    )
    return host_sizes.join(
        common_names.groupBy("host").agg(
            F.sort_array(F.collect_list("name")).alias("names")
        ),
        "host",
        "left",
    )


def _collect_samples(samples: DataFrame) -> DataFrame:
    return samples.groupBy("host", "groups", "group").agg(
        F.sort_array(F.collect_list("sample")).alias("samples")
    )


def _generalize_samples(groups: DataFrame) -> DataFrame:
    """Merge each group's ``samples`` into one ``sample``.

    The inputs are skeletons if the template ``names`` column is present, and partial wrappers otherwise.
    """
    has_skeletons = "names" in groups.columns

    def merge_group(group: dict) -> str:
        if not has_skeletons and len(group["samples"]) == 1:
            return group["samples"][0]
        samples, names = map(wrappers.loads, group["samples"]), frozenset(
            group.get("names") or ()
        )
        if has_skeletons:
            samples = (assign_element_kinds(page, names) for page in samples)
        wrapper = reduce(wrappers.generalize, samples)
        wrapper.names = wrapper.names or tuple(sorted(names))
        return wrappers.dumps(
            wrappers.finalize_wrapper(wrapper) if group["groups"] == 1 else wrapper
        )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = [merge_group(group.as_py()) for group in batch.to_struct_array()]
            yield batch.select(["host", "groups", "group"]).append_column(
                "sample", pa.array(samples, pa.string())
            )

    return groups.mapInArrow(
        merge_partition, "host string, groups long, group long, sample string"
    )


def _batch_pages_by_host(pages: DataFrame) -> DataFrame:
    """Group each Arrow batch's ``pages`` into one row per ``host``, so the wrapper is joined only once per group."""

    def group_by_host(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("host")
            hosts, counts = pc.value_counts(sorted_batch["host"]).flatten()
            offsets = pa.array(lengths_to_offsets(counts.to_numpy()), pa.int32())
            yield pa.record_batch(
                {
                    "host": hosts,
                    "pages": pa.ListArray.from_arrays(offsets, sorted_batch["page"]),
                }
            )

    pages_with_host = pages.select(
        url_host("url").alias("host"),
        F.struct("page_id", "url", sanitize_utf8("html")).alias("page"),
    )
    return pages_with_host.mapInArrow(
        group_by_host,
        pages_with_host.select(
            "host", F.array("page").alias("pages")
        ).schema.toNullable(),
    )
