"""Main-text extraction by inferring each host's template from equivalence classes (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of its host. Tokens generated by the same template
fragment share a vector, whereas article text does not. The algorithm has four steps:

1. Group tokens into equivalence classes by vector. Each vector is reduced to an order-independent 128-bit
   fingerprint, so hosts of any size use partial aggregation and no task has to collect a host's pages.
2. Keep the valid classes: those that are frequent, contain markup and have the same order on most of their pages.
3. Nest the valid classes by token path to build the host's template. Its text tokens are fixed, and the
   remaining content of its elements forms the slots.
4. Select the content slot: the innermost slot containing both the headline and the body, or most of the host's
   variable text. This excludes boilerplate identified by the markup (menus, ads and so on) and threads: parts
   of the template that repeat within a page, each with a byline, such as reader comments.

A page that has no template, or lacks its content slot, is treated as a single-page host: all of its
elements belong to the template and none of its text does.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    expr,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from quotemill.llm.html_tokens import (
    ARTICLE,
    BLOCK,
    BOX,
    HEADING,
    HEADLINE,
    MAIN,
    ROOT,
    TEXT,
    PageReader,
    Token,
)
from quotemill.llm.text import make_scalar_udf, text_or_empty
from quotemill.sources.scratch import Scratch, broadcast_if_small, materialize

_OUTLINE_SCHEMA = "array<struct<token bigint, parent bigint, depth int, kind int, mass bigint, prose bigint, count int>>"
_TEMPLATE_SCHEMA = "slot bigint, threads array<bigint>, fixed array<bigint>"

# Weight multiplier for text inside <main> or <article> when searching for the content slot.
_ARTICLE_WEIGHT = 4

# The search descends into a child with more than _DOMINANT_SHARE of the text, unless the parent's own
# paragraphs account for more than _LOOSE_SHARE.
_DOMINANT_SHARE, _LOOSE_SHARE = 0.6, 0.02

# Mean length thresholds in characters: the upper bound for a byline and the lower bound for a full paragraph.
_BYLINE_CHARACTERS = 80
_PARAGRAPH_CHARACTERS = 160

# An element is treated as a wrapper if a post list accounts for at least this fraction of its text.
_WRAPPED_SHARE = 0.9


class _TokenStats(NamedTuple):
    """Per-token length of candidate text: ``mass`` is the total; ``prose`` excludes headings and nested containers."""

    token: int
    parent: int
    depth: int
    kind: int
    mass: int
    prose: int
    count: int = 1


def _propagate_text_counts(
    nodes: Iterable[_TokenStats], char_counts: dict[int, int]
) -> tuple[Counter, Counter]:
    """Propagate character counts to ancestor elements and return the ``mass`` and ``prose`` totals per token."""
    mass = Counter(char_counts)
    prose = Counter(char_counts)
    for node in sorted(nodes, key=lambda node: -node.depth):
        mass[node.parent] += mass[node.token]
        prose[node.parent] += prose[node.token] if node.kind <= BLOCK else 0
    return mass, prose


def _build_outline(tokens: list[Token]) -> list[_TokenStats]:
    """Return statistics for each distinct token on a page, in order of first occurrence."""
    counts = Counter(token.id for token in tokens)
    char_counts = Counter()
    for token in tokens:
        char_counts[token.id] += 0 if token.furniture else len(token.text)
    nodes = {token.id: _TokenStats(*token[:4], 0, 0) for token in tokens}.values()
    mass, prose = _propagate_text_counts(nodes, char_counts)
    return [
        _TokenStats(*node[:4], mass[node.token], prose[node.token], counts[node.token])
        for node in nodes
    ]


class _TokenTree:
    """The token tree of a template or a single page, with a synthetic root. Fixed text has zero ``mass``."""

    def __init__(self, nodes: Iterable[_TokenStats]):
        self.upwards = sorted(nodes, key=lambda node: -node.depth)
        self.children = defaultdict(list)
        for node in self.upwards:
            self.children[node.parent].append(node)
        top_level = self.children[ROOT]
        mass = sum(node.mass for node in top_level)
        prose = sum(node.prose for node in top_level if node.kind <= BLOCK)
        root = _TokenStats(
            ROOT,
            ROOT,
            0,
            BOX,
            mass,
            prose,
            min((node.count for node in top_level), default=1),
        )
        self.tallies = {node.token: node for node in (root, *self.upwards)}

    def lineage(self, token: int) -> set[int]:
        """Return the ids of a token and all of its ancestors."""
        path = {token}
        while token != ROOT:
            path.add(token := self.tallies[token].parent)
        return path


def _has_byline(tree: _TokenTree, element: _TokenStats) -> bool:
    """Return whether an element contains one main passage plus byline-length text, ignoring headings."""
    children = tree.children[element.token]
    passage_chars = max(
        (child.mass for child in children if child.kind in (BLOCK, BOX)), default=0
    )
    byline_chars = (
        element.mass
        - passage_chars
        - sum(child.mass for child in children if child.kind in (HEADING, HEADLINE))
    )
    return 0 < byline_chars <= min(passage_chars, _BYLINE_CHARACTERS * element.count)


def _has_template_heading(tree: _TokenTree, element: _TokenStats) -> bool:
    """Return whether an element has a heading with fixed template text, such as "Have your say"."""
    headings = (
        child
        for child in tree.children[element.token]
        if child.kind == HEADING and not child.mass
    )
    return any(tree.children[heading.token] for heading in headings)


def _find_post_lists(tree: _TokenTree) -> dict[int, float]:
    """Map each post list, and each element that wraps one, to its mean post length in characters.

    Posts occur more often than their parent element, or are unnamed sibling containers. They either have a byline
    or are containers under a template heading. Sections (a heading but no byline) and table rows are not posts.
    """
    post_lists = {}
    for node in tree.upwards:
        parent = tree.tallies[node.parent]
        if node.kind not in (BLOCK, BOX) or not node.mass:
            continue
        is_repeated = node.count > parent.count
        is_sibling_container = (
            node.kind == BOX
            and not parent.prose
            and node.mass <= _DOMINANT_SHARE * parent.mass
        )
        if (is_repeated or is_sibling_container) and _has_byline(tree, node):
            post_lists[node.token if is_repeated else parent.token] = (
                node.mass / node.count
            )
        elif not node.prose and _has_template_heading(tree, node):
            post = max(tree.children[node.token], key=lambda child: child.mass)
            if post.kind == BOX and post.count > node.count:
                post_lists[node.token] = post.mass / post.count
        if node.token in post_lists and node.mass >= _WRAPPED_SHARE * parent.mass:
            post_lists[parent.token] = post_lists[node.token]
    return post_lists


def _find_article_body(
    tree: _TokenTree, post_lists: dict[int, float], headline_path: set[int]
) -> int:
    """Find the container with the most prose per occurrence or post, boosting full paragraphs under the headline."""

    def score_container(container: _TokenStats) -> float:
        has_body_paragraphs = container.token in headline_path and any(
            child.kind == BLOCK
            and child.count >= 2 * container.count
            and child.prose > _PARAGRAPH_CHARACTERS * child.count
            for child in tree.children[container.token]
        )
        return min(
            container.prose / container.count, post_lists.get(container.token, inf)
        ) * (_ARTICLE_WEIGHT if has_body_paragraphs else 1)

    return max(
        (node for node in tree.tallies.values() if node.kind >= BOX),
        key=score_container,
    ).token


def _find_content_slot(tree: _TokenTree, full_article_ids: Collection[int]) -> int:
    """Descend from the root while a child container has <main> or <article> text, a full article or most of the text."""
    semantic_chars = Counter()
    for node in tree.upwards:
        semantic_chars[node.token] = (
            node.mass if node.kind >= MAIN else semantic_chars[node.token]
        )
        semantic_chars[node.parent] += semantic_chars[node.token]

    def score_container(container: _TokenStats) -> int:
        return container.mass + (_ARTICLE_WEIGHT - 1) * semantic_chars[container.token]

    slot = tree.tallies[ROOT]
    while slot.kind != ARTICLE and (
        containers := [node for node in tree.children[slot.token] if node.kind >= BOX]
    ):
        best = max(containers, key=score_container)
        if not semantic_chars[best.token]:
            best = next(
                (
                    container
                    for container in containers
                    if container.token in full_article_ids
                ),
                best,
            )
        is_dominant = (
            best.mass > _DOMINANT_SHARE * slot.mass
            and slot.prose <= _LOOSE_SHARE * slot.mass
        )
        if not (
            is_dominant or semantic_chars[best.token] or best.token in full_article_ids
        ):
            break
        slot = best
    return slot.token


def _locate_article(nodes: Iterable[_TokenStats]) -> tuple[int, list[int]]:
    """Return the ids of the content slot and of the threads (post lists that are separate from the article).

    A container with both the body and the only headline counts as a full article. A post list that is a
    direct child of the body counts as a thread only if it has a template heading.
    """
    tree = _TokenTree(nodes)
    post_lists = _find_post_lists(tree)
    headline_ids = [
        node.token for node in tree.upwards if node.kind == HEADLINE and node.mass
    ]
    headline_path = tree.lineage(headline_ids[0] if len(headline_ids) == 1 else ROOT)
    body_id = _find_article_body(tree, post_lists, headline_path)
    body_path = tree.lineage(body_id)
    article_path_ids = body_path | headline_path
    threads = {
        token: tree.tallies[token].mass
        for token in post_lists.keys() - article_path_ids
        if tree.tallies[token].parent in article_path_ids
        and (
            tree.tallies[token].parent != body_id
            or _has_template_heading(tree, tree.tallies[token])
        )
    }
    thread_chars, _ = _propagate_text_counts(tree.upwards, threads)
    content_tree = _TokenTree(
        node._replace(mass=node.mass - thread_chars[node.token])
        for node in tree.upwards
    )
    return _find_content_slot(content_tree, body_path & headline_path), sorted(threads)


def _build_template(members: list[dict]) -> tuple[int, list[int], list[int]] | None:
    """Derive a host's content slot, threads and fixed text ids from the tokens of its valid classes.

    A class that starts inside a non-template element cannot be nested and is dropped. Return None if the
    pages are mostly duplicates of one article, since the article is then indistinguishable from the template.
    """
    template_nodes = {}
    for node in sorted(
        (_TokenStats(**member) for member in members),
        key=lambda node: (node.depth, node.token),
    ):
        if node.parent == ROOT or node.parent in template_nodes:
            template_nodes[node.token] = node
    fixed = {
        node.token: node.mass for node in template_nodes.values() if node.kind == TEXT
    }
    fixed_mass, fixed_prose = _propagate_text_counts(template_nodes.values(), fixed)
    slots = {
        token: node._replace(
            mass=node.mass - fixed_mass[token], prose=node.prose - fixed_prose[token]
        )
        for token, node in template_nodes.items()
    }
    article_ids = [
        token
        for token, node in template_nodes.items()
        if node.kind == ARTICLE and node.mass
    ]
    subtree_ids = article_ids or [
        token for token, node in template_nodes.items() if node.parent == ROOT
    ]
    variable_chars, total_chars = (
        sum(nodes[token].mass for token in subtree_ids)
        for nodes in (slots, template_nodes)
    )
    if variable_chars <= (0.5 if article_ids else 0.05) * total_chars:
        return None
    return *_locate_article(slots.values()), sorted(fixed)


def _extract_page_text(
    tokens: list[Token],
    slot: int | None,
    threads: list[int] | None,
    fixed: Collection[int],
) -> str:
    """Join the variable text in the content slot, prepending the page's headline if it precedes the slot."""
    if slot is None or slot != ROOT and all(token.id != slot for token in tokens):
        slot, threads = _locate_article(
            _build_outline([token for token in tokens if token.id not in fixed])
        )
    content_ids = {slot}
    thread_ids = set(threads)
    headline_ids = set()
    texts = []
    headline = []
    for token in tokens:
        if token.kind != TEXT:
            content_ids.update(
                [token.id]
                if token.parent in content_ids and token.id not in thread_ids
                else []
            )
            headline_ids.update([token.id] if token.kind == HEADLINE else [])
        elif token.furniture or token.id in fixed:
            continue
        elif token.parent in content_ids:
            texts.append(token.text)
        elif token.parent in headline_ids and not texts:
            headline = [token.text]
    return " ".join(texts if content_ids & headline_ids else headline + texts)


def _build_outlines(pages: pa.Array) -> pa.Array:
    reader = PageReader()
    fields = [
        (name, pa.int32() if name in ("depth", "kind", "count") else pa.int64())
        for name in _TokenStats._fields
    ]
    return pa.array(
        [_build_outline(reader.tokens(html.as_py())) for html in pages],
        pa.list_(pa.struct(fields)),
    )


def _extract_page_texts(
    pages: pa.Array, slots: pa.Array, threads: pa.Array, fixed: pa.Array
) -> pa.Array:
    reader = PageReader()
    rows = (
        (value.as_py() for value in row) for row in zip(pages, slots, threads, fixed)
    )
    articles = [
        _extract_page_text(reader.tokens(html), slot, thread_ids, set(fixed_ids or ()))
        for html, slot, thread_ids, fixed_ids in rows
    ]
    return pa.array(articles, pa.string())


def _host() -> Column:
    """Extract the URL's lowercase host without user info or port, or null if there is no host."""
    host = regexp_extract(
        text_or_empty("url"),
        r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def _frequent_tokens(
    occurrences: DataFrame, outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return tokens that meet their host's support thresholds, with their occurrence ``vector`` and per-host totals."""
    vector_hashes = [bit_xor(xxhash64(lit(salt), "page", "count")) for salt in (0, 1)]
    token_stats = occurrences.groupBy("host", "token", "parent", "depth", "kind").agg(
        struct(vector_hashes[0].alias("high"), vector_hashes[1].alias("low")).alias(
            "vector"
        ),
        F.count("*").alias("support"),
        F.sum("mass").alias("mass"),
        F.sum("prose").alias("prose"),
        F.sum("count").alias("count"),
    )
    thresholds = outlines.groupBy("host").agg(
        (F.count("*") * min_share).alias("needed")
    )
    return (
        token_stats.filter(col("support") >= min_pages)
        .join(thresholds, "host")
        .filter("support > needed")
        .drop("needed")
    )


def _valid_classes(occurrences: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return ``host`` and ``vector`` for classes with markup and the same token order on most of their pages."""
    members = occurrences.drop("kind", "count").join(
        broadcast_if_small(frequent_tokens), ["host", "token"]
    )
    ordered_tokens = sort_array(collect_list(struct("place", "token")))["token"]
    return (
        members.groupBy("host", "vector", "page")
        .agg(xxhash64(ordered_tokens).alias("order"), F.max("kind").alias("kind"))
        .filter(col("kind") != TEXT)
        .groupBy("host", "vector", "order")
        .count()
        .groupBy("host", "vector")
        .agg(expr("2 * max(count) > sum(count) as ordered"))
        .filter("ordered")
    )


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Materialize one row per host with a template: ``host`` and the ``slot``, ``threads`` and ``fixed`` token ids.

    A class is frequent if it occurs on at least ``min_pages`` pages and on more than ``min_share`` of its
    host's pages, after deduplicating by HTML. This bounds a template's size at 1 / ``min_share`` times the
    host's mean token count per page, regardless of the number of pages.
    """
    html = text_or_empty("html")
    outline = arrow_udf(_build_outlines, _OUTLINE_SCHEMA)(html)
    with Scratch(pages.sparkSession, "outlines") as scratch:
        valid_pages = pages.filter(_host().isNotNull() & (html != ""))
        parsed = valid_pages.select(
            _host().alias("host"),
            xxhash64(html).alias("page"),
            outline.alias("outline"),
        )
        outlines = scratch.keep(parsed.dropDuplicates(["host", "page"]))
        occurrences = outlines.select(
            "host", "page", posexplode("outline").alias("place", "tally")
        )
        occurrences = occurrences.select("host", "page", "place", "tally.*")
        frequent_tokens = scratch.keep(
            _frequent_tokens(occurrences, outlines, min_pages, min_share)
        )
        members = (
            frequent_tokens.join(
                _valid_classes(occurrences, frequent_tokens), ["host", "vector"], "semi"
            )
            .groupBy("host")
            .agg(collect_list(struct(*_TokenStats._fields)).alias("members"))
        )
        templates = members.select(
            "host",
            make_scalar_udf(_build_template, _TEMPLATE_SCHEMA)("members").alias(
                "template"
            ),
        )
        return materialize(templates.select("host", "template.*"), "templates").filter(
            "slot is not null"
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Text blocks are unescaped, trimmed and joined in document order, with whitespace collapsed to single
    spaces. By default, ``templates`` are inferred from ``pages``.

    Null or empty HTML yields empty text, and pages are never truncated by length or depth. A page whose URL
    is null or has no host is processed on its own. Duplicate rows get the same text and do not bias the template,
    and a null ``page_id`` is passed through. Other columns are ignored, and empty input yields an empty result.
    """
    templates = infer_templates(pages) if templates is None else templates
    pages_with_host = pages.select(
        "page_id", "url", _host().alias("host"), text_or_empty("html").alias("html")
    )
    text = arrow_udf(_extract_page_texts, "string")("html", "slot", "threads", "fixed")
    return pages_with_host.join(broadcast_if_small(templates), "host", "left").select(
        "page_id", "url", text.alias("text")
    )
