"""Main text extraction from web pages using a site style tree (based on Yi, Liu and Li, KDD 2003).

The trees of a host's pages are merged, so that sections with the same path map to one node. A node's
*presentation* importance is the entropy of its layouts across those pages, and its *content* importance
is one minus the entropy of its texts' distribution across them. Boilerplate has the same layout and text
on every page, so it scores low on both. Low-importance subtrees are then pruned from each page.

A node id is a hash of its host and path, so merging is a regular group-by with partial aggregation,
and a host's pages are never collected in one task. A small tree is broadcast, which avoids shuffling
the pages. A larger tree is joined to them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract, struct, xxhash64
from xxhash import xxh3_64_intdigest

from dueline.llm.corpus import configure_session, store
from dueline.llm.html_outline import Outline, Section
from dueline.llm.words import map_arrays
from dueline.operators.relational import aggregate_for_join, aggregate_by

_HOST = r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:\s]*)"
# A feature (``trait``) is a hash of either a node's layout, with null ``chars``, or one of its text blocks.
_FEATURES_TYPE = pa.list_(
    pa.struct({"node": pa.int64(), "trait": pa.int64(), "chars": pa.int64()})
)
_PAGE_FEATURES_SCHEMA = "page_key long, signature long, traits array<struct<node: long, trait: long, chars: long>>"

# Minimum fraction of a page's text that an untitled article landmark needs to count as the main content.
_LANDMARK_SHARE = 0.2
# Score bonus, in characters, for paragraphs under a title, so that a short article outranks small print.
_TITLE_CHARS = 250


def extract_main_text(
    pages: DataFrame, threshold: float = 0.4, most_broadcast: int = 500_000
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for every input row of ``page_id``, ``url`` and ``html``.

    A subtree is pruned if its importance is below ``threshold`` times that of the page's top-scoring section.
    Importance is discounted by a section's link density, and is zero where the page's markup identifies
    a section as outside the article. This also handles single-page hosts, as well as adverts and comments,
    which differ on every page. Unmarked boilerplate with changing text is detected by its position relative
    to the top-scoring section and its title. The remaining blocks are joined in page order with blank lines.

    HTML that is null or has no text yields an empty string. Pages without a host are treated as one site.
    Duplicate pages count once in the tree, but each gets an output row. Other columns are ignored.
    ``most_broadcast`` is the maximum number of nodes to broadcast and does not affect the result.
    """
    spark = pages.sparkSession
    keyed_pages = _with_page_keys(pages)
    page_features = store(_extract_page_features(keyed_pages), "outlines")
    tree = store(
        _aggregate_node_importance(page_features)
        .filter("importance < 1")
        .select("node", "importance"),
        "tree",
    )
    use_broadcast = tree.count() <= most_broadcast
    broadcast_tree = spark.sparkContext.broadcast(
        dict(tree.collect()) if use_broadcast else {}
    )
    if use_broadcast:
        scored_pages = keyed_pages.withColumn(
            "own_nodes", lit(None).cast("map<long, double>")
        )
    else:
        page_nodes = page_features.selectExpr(
            "page_key", "explode(array_distinct(traits.node)) AS node"
        ).join(tree, "node")
        page_importances = aggregate_by(
            page_nodes,
            ["page_key"],
            own_nodes="map_from_entries(collect_set(struct(node, importance)))",
        )
        scored_pages = keyed_pages.join(
            store(page_importances, "importances"), "page_key", "left"
        )

    def extract_texts(rows: pa.StructArray) -> pa.Array:
        texts = (
            extract_page_text(
                host,
                Outline(html),
                dict(importances) if importances else broadcast_tree.value,
                threshold,
            )
            for host, html, importances in zip(
                *(column.to_pylist() for column in rows.flatten())
            )
        )
        return pa.array(texts, pa.string())

    text = map_arrays(extract_texts, "string", struct("host", "html", "own_nodes"))
    return scored_pages.select("page_id", "url", text.alias("text"))


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Return every host's nodes with their ``pages`` count and ``presentation``, ``content`` and combined ``importance``."""
    return _aggregate_node_importance(_extract_page_features(_with_page_keys(pages)))


def compute_node_ids(host: str, sections: list[Section]) -> list[int]:
    """Return each section's node id: a hash of its parent's id, its tag and names, and its ordinal among matching siblings."""
    node_ids = [_hash(host.encode())]
    sibling_counts = Counter()
    for section in sections[1:]:
        path_key = f"{node_ids[section.parent]} {section.tag} {' '.join(section.names)}"
        sibling_counts[path_key] += 1
        node_ids.append(_hash(f"{path_key} {sibling_counts[path_key]}".encode()))
    return node_ids


def extract_page_text(
    host: str, outline: Outline, importances: Mapping[int, float], threshold: float
) -> str:
    """Return the page's text after pruning low-importance subtrees. Nodes missing from ``importances`` default to 1."""
    sections = outline.sections
    is_candidate = _flag_candidate_sections(sections)
    char_counts = [
        section.chars * flag for section, flag in zip(sections, is_candidate)
    ]
    weights = [
        importances.get(node_id, 1.0) * max(n_chars - section.link_chars, 0)
        for node_id, section, n_chars in zip(
            compute_node_ids(host, sections), sections, char_counts
        )
    ]
    main_index = max(
        range(len(sections)),
        key=lambda index: _score_section(sections[index], weights[index]),
    )
    if not weights[main_index]:
        return ""
    min_importance = threshold * weights[main_index] / char_counts[main_index]
    contains_main = _sum_subtrees(
        sections, [index == main_index for index in range(len(sections))]
    )
    subtree_weights = _sum_subtrees(sections, weights)
    subtree_chars = _sum_subtrees(sections, char_counts)
    is_important = [
        flag and weight >= min_importance * n_chars
        for flag, weight, n_chars in zip(is_candidate, weights, char_counts)
    ]
    boilerplate = _find_sibling_boilerplate(sections, main_index, is_important)
    # Plain lists and tables inside the main section count as its content, however often they recur.
    main_content = {main_index}
    unpruned = {0}
    selected = set()
    for index, section in enumerate(sections):
        if (
            section.parent in main_content
            and not section.names
            and section.tag != "div"
        ):
            main_content.add(index)
        is_important_subtree = (
            index not in boilerplate
            and subtree_weights[index] >= min_importance * subtree_chars[index]
        )
        if section.parent in unpruned and (
            contains_main[index] or index in main_content or is_important_subtree
        ):
            unpruned.add(index)
            if is_important[index] or (is_candidate[index] and index in main_content):
                selected.add(index)
    return "\n\n".join(
        text for section_index, text in outline.blocks if section_index in selected
    )


def _score_section(section: Section, weight: float) -> float:
    is_titled = weight and section.has_title and "p" in section.layout
    return weight * (1 + _TITLE_CHARS / section.chars) if is_titled else weight


def _find_sibling_boilerplate(
    sections: list[Section], main_index: int, is_important: list[bool]
) -> set[int]:
    """Return the boilerplate subtrees surrounding the subtree that contains the main paragraphs and their title.

    An article starts at its title and can continue only in subtrees with more structure than plain text in
    ``div``s. An ``article`` element is never split, and a subtree with its own title is never flagged.
    """
    if "p" not in sections[main_index].layout:
        return set()
    title_counts = _sum_subtrees(
        sections,
        [section.has_title and flag for section, flag in zip(sections, is_important)],
    )
    non_div_counts = _sum_subtrees(
        sections, [{section.tag, *section.layout} != {"div"} for section in sections]
    )
    path = [main_index]
    while path[-1]:
        path.append(sections[path[-1]].parent)
    titled_ancestor = next((index for index in path if title_counts[index]), 0)
    article_root = min(
        [
            titled_ancestor,
            *(index for index in path if sections[index].tag == "article"),
        ]
    )
    ancestors = {index for index in path if index < article_root}
    return {
        index
        for index, section in enumerate(sections)
        if section.parent in ancestors
        and not title_counts[index]
        and (index < article_root or not non_div_counts[index])
    }


def _with_page_keys(pages: DataFrame) -> DataFrame:
    configure_session(pages.sparkSession)
    return pages.select(
        "page_id",
        "url",
        xxhash64("page_id", "url", "html").alias("page_key"),
        lower(regexp_extract(coalesce("url", lit("")), _HOST, 1)).alias("host"),
        coalesce("html", lit("")).alias("html"),
    )


def _extract_page_features(keyed_pages: DataFrame) -> DataFrame:
    """Return each page's features and a signature used to deduplicate pages with the same host and text."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                *map(
                    _compute_features,
                    batch["host"].to_pylist(),
                    map(Outline, batch["html"].to_pylist()),
                )
            ]
            signatures = pa.array([signature for signature, _ in results], pa.int64())
            features = pa.array([features for _, features in results], _FEATURES_TYPE)
            yield pa.record_batch(
                {
                    "page_key": batch["page_key"],
                    "signature": signatures,
                    "traits": features,
                }
            )

    return keyed_pages.select("page_key", "host", "html").mapInArrow(
        extract_features, _PAGE_FEATURES_SCHEMA
    )


def _compute_features(
    host: str, outline: Outline
) -> tuple[int, list[tuple[int, int, int | None]]]:
    node_ids = compute_node_ids(host, outline.sections)
    is_candidate = _flag_candidate_sections(outline.sections)
    layouts = [
        (node_id, _hash(" ".join(section.layout).encode()), None)
        for node_id, section in zip(node_ids, outline.sections)
    ]
    # Strip digits before hashing so that texts differing only in dates or counters match.
    text_lengths = {
        (index, _hash(text.encode().translate(None, b"0123456789"))): len(text)
        for index, text in outline.blocks
    }
    signature = _hash(
        repr(
            [
                host,
                *(
                    text_hash
                    for index, text_hash in text_lengths
                    if is_candidate[index]
                ),
            ]
        ).encode()
    )
    return signature, layouts + [
        (node_ids[index], text_hash, n_chars)
        for (index, text_hash), n_chars in text_lengths.items()
    ]


def _aggregate_node_importance(page_features: DataFrame) -> DataFrame:
    """Compute each node's importance. Entropies use log base ``pages + 1`` to discount evidence from few pages."""
    distinct_pages = aggregate_by(
        page_features, ["signature"], traits="min_by(traits, page_key)"
    )
    feature_counts = aggregate_by(
        distinct_pages.selectExpr("inline(traits)"),
        ["node", "trait"],
        seen="count(*)",
        chars="sum(chars)",
    )
    node_stats = aggregate_for_join(
        feature_counts,
        ["node"],
        pages="sum(seen) FILTER (WHERE chars IS NULL)",
        layout_spread="sum(seen * ln(seen)) FILTER (WHERE chars IS NULL)",
        text_spread="sum(chars * ln(seen)) / sum(chars)",
    )
    return node_stats.selectExpr(
        "node",
        "pages",
        "(ln(pages) - layout_spread / pages) / ln(pages + 1) AS presentation",
        "coalesce(1 - text_spread / ln(pages + 1), 0) AS content",
    ).selectExpr("*", "round(1 - (1 - presentation) * (1 - content), 12) AS importance")


def _flag_candidate_sections(sections: list[Section]) -> list[bool]:
    """Flag the sections that are candidates for the main text, based on the page's markup alone."""
    title_counts = _sum_subtrees(sections, [section.has_title for section in sections])
    article_flags = [
        sec.tag == "main" or (sec.is_landmark and n_titles > 0)
        for sec, n_titles in zip(sections, title_counts)
    ]
    is_content = _flag_outside_subtrees(
        sections, [section.is_furniture for section in sections]
    )
    if not any(
        is_article and flag for is_article, flag in zip(article_flags, is_content)
    ):
        # An ancestor of the only article is not boilerplate, regardless of its tag or names.
        article_counts = _sum_subtrees(sections, article_flags)
        is_content = _flag_outside_subtrees(
            sections,
            [
                sec.is_furniture and not count
                for sec, count in zip(sections, article_counts)
            ],
        )
    subtree_chars = _sum_subtrees(
        sections, [section.chars * flag for section, flag in zip(sections, is_content)]
    )
    in_article = [False]
    for index, section in enumerate(sections[1:], 1):
        is_significant = (
            article_flags[index]
            or subtree_chars[index] >= _LANDMARK_SHARE * subtree_chars[0]
        )
        is_article_root = (
            section.is_landmark and subtree_chars[index] > 0 and is_significant
        )
        in_article.append(
            is_content[index] and (in_article[section.parent] or is_article_root)
        )
    return in_article if any(in_article) else is_content


def _flag_outside_subtrees(sections: list[Section], marked: list[bool]) -> list[bool]:
    """Flag the sections that are outside every marked subtree."""
    is_outside = [True]
    for section, is_marked in zip(sections[1:], marked[1:]):
        is_outside.append(is_outside[section.parent] and not is_marked)
    return is_outside


def _sum_subtrees(sections: list[Section], values: list) -> list:
    sums = list(values)
    for index in range(len(sections) - 1, 0, -1):
        sums[sections[index].parent] += sums[index]
    return sums


def _hash(data: bytes) -> int:
    return xxh3_64_intdigest(data) - (1 << 63)
