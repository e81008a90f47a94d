"""Detect each file's licence from its own notices or the nearest licence file, using only built-in Spark functions.

Notices are represented as sparse TF-IDF vectors of unigrams and bigrams and joined to the templates on their terms.
IDF is computed over the template licences, so a file's result doesn't depend on the rest of the corpus.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, text_literal
from skyledger.llm.licence_templates import TEMPLATES, load_full_texts
from skyledger.operators.skew import skew_safe_join
from skyledger.sources.scratch import materialize

# A line can start or end a notice only if it contains one of these keywords.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "distribut",
    "warrant",
)
LICENCE_FILE_PATTERN = r"(?i)^(?:[a-z\d]+[-_])?(?:(?:un)?licen[cs]e|copying)(?:[-_][\w.-]+|\.(?:txt|md|rst|lesser))?$"

_MAX_GAP_LINES = 4
_WORD = r"[\p{L}\d]+(?:\.\d+)?"


def scan_licences(
    files: DataFrame, templates: DataFrame | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the ``licence``, cosine ``score`` and ``origin`` for each row of ``doc_id``, ``path`` and ``text``.

    A file is assigned the licence whose template best matches any notice in its text, if the cosine similarity meets
    the threshold; its origin is then ``own``. Otherwise the licence is ``inherited`` from the recognised licence file
    in the nearest enclosing directory, whose path is in ``inherited_from``. If neither applies, all four columns are
    null. ``templates`` has ``licence`` and ``text`` columns and defaults to common public licences.

    Licences quote each other, so a licence file is matched on its full text first, with its notices as a fallback.
    The default templates include full licence texts only for this purpose.

    Ties are broken by licence name, and any licence takes precedence over a bare reservation of rights. A null or
    empty text has no notices, and a null path belongs to no directory. Every input row is returned, including
    duplicates, with its ``doc_id`` and ``path``. Other columns are ignored.
    """
    notice_templates = full_text_templates = templates
    if templates is None:
        notice_templates, full_text_templates = (
            files.sparkSession.createDataFrame(
                pa.table(list(zip(*rows)), ["licence", "text"])
            )
            for rows in (TEMPLATES, [*TEMPLATES, *load_full_texts().items()])
        )
    file_notices = materialize(_extract_file_notices(files), "files")
    notice_matches = _matches(file_notices, notice_templates, threshold, whole=False)
    full_text_matches = _matches(
        file_notices, full_text_templates, threshold, whole=True
    )
    matches = materialize(notice_matches.union(full_text_matches), "notices")

    own_matches = matches.groupBy("file").agg(*aliased_columns(own="min(match)"))
    directory_matches = (
        matches.filter("is_licence_file")
        .groupBy("directory")
        .agg(*aliased_columns(match="min(match)"))
    )
    inherited_matches = _match_nearest_ancestor(
        file_notices.select("directory").distinct(), directory_matches
    )
    return skew_safe_join(
        file_notices.join(own_matches, "file", "left"),
        inherited_matches,
        ["directory"],
        "left",
    ).select(
        "doc_id",
        "path",
        *aliased_columns(
            licence="nvl(own, inherited).licence",
            score="nvl(own, inherited).score",
            origin="CASE WHEN own IS NOT NULL THEN 'own' WHEN inherited IS NOT NULL THEN 'inherited' END",
            inherited_from="if(own IS NULL, inherited.path, NULL)",
        ),
    )


def match_templates(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the best ``licence`` and its ``score`` for each distinct ``notice`` that shares a term with a template.

    Out-of-vocabulary terms, such as years or authors, get the minimum IDF, the same as terms common to all licences.
    """
    valid_templates = (
        templates.filter("licence IS NOT NULL").select("licence", "text").distinct()
    )
    num_licences = valid_templates.select("licence").distinct().count()
    template_tf = _compute_term_frequencies(
        valid_templates.select("*", *aliased_columns(template="xxhash64(text)")),
        ["licence", "template"],
        "text",
    )
    term_idf = template_tf.groupBy("term").agg(
        *aliased_columns(idf=f"1 + ln({num_licences} / count(DISTINCT licence))")
    )
    template_weights = template_tf.join(term_idf, "term").select(
        "*",
        *aliased_columns(
            weight="tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY licence, template))"
        ),
    )
    # Posting list size is bounded by the number of templates. Spark broadcasts the index if its files are small.
    inverted_index = template_weights.groupBy("term", "idf").agg(
        *aliased_columns(postings="collect_list(struct(licence, template, weight))")
    )
    inverted_index = materialize(inverted_index, "templates")

    hashed_notices = notices.distinct().select(
        "notice", *aliased_columns(digest="unhex(sha2(notice, 256))")
    )
    terms = skew_safe_join(
        _compute_term_frequencies(hashed_notices, ["digest"], "notice"),
        inverted_index,
        ["term"],
        "left",
    )
    terms = terms.select(
        "digest", "postings", *aliased_columns(own_weight="tf * nvl(idf, 1)")
    )
    norms = terms.groupBy("digest").agg(
        *aliased_columns(norm="sqrt(sum(own_weight * own_weight))")
    )
    grouped_postings = terms.selectExpr(
        "digest", "own_weight", "inline(postings)"
    ).groupBy("digest", "licence", "template")
    dot_products = grouped_postings.agg(
        *aliased_columns(dot="round(sum(own_weight * weight), 9)")
    )
    best_matches = dot_products.groupBy("digest").agg(
        *aliased_columns(
            licence="min_by(licence, struct(-dot, licence))", dot="max(dot)"
        )
    )
    scored = hashed_notices.join(best_matches, "digest").join(norms, "digest")
    return scored.select(
        "notice", "licence", *aliased_columns(score="round(dot / norm, 6)")
    )


def _matches(
    file_notices: DataFrame, templates: DataFrame, threshold: float, whole: bool
) -> DataFrame:
    """Return a ``match`` struct for each notice or full text that meets the threshold. The best match sorts first."""
    passages_expr = "array_compact(array(whole_text))" if whole else "notices"
    notices = file_notices.selectExpr(
        "file",
        "directory",
        "is_licence_file",
        "path",
        f"explode({passages_expr}) AS notice",
    )
    best_matches = match_templates(notices.select("notice"), templates).filter(
        f"score >= {threshold}"
    )
    sort_fields = f"licence LIKE 'LicenseRef-%' AS vague, {not whole} AS excerpt, -score AS distance"
    return skew_safe_join(notices, best_matches, ["notice"]).select(
        "file",
        "directory",
        "is_licence_file",
        *aliased_columns(match=f"struct({sort_fields}, licence, score, path)"),
    )


def _extract_file_notices(files: DataFrame) -> DataFrame:
    """Add a unique id and the directory to each row, and replace its text with the extracted notices.

    Notices are the lines and sentences that contain a legal keyword, plus blocks in which such lines are close
    together. A licence file that contains a keyword also keeps its ``whole_text``.
    """

    def has_legal_keyword(column: str) -> str:
        return f"({' OR '.join(f'contains({column}, {text_literal(keyword)})' for keyword in LEGAL_KEYWORDS)})"

    with_path_parts = files.select(
        "doc_id",
        "path",
        *aliased_columns(
            parts="filter(split(path, '/'), part -> part NOT IN ('', '.'))",
            text="lower(make_valid_utf8(text))",
        ),
    )
    with_lines = with_path_parts.select(
        "*",
        *aliased_columns(
            directory="slice(parts, 1, greatest(size(parts) - 1, 0))",
            is_licence_file=f"nvl(try_element_at(parts, -1) RLIKE {text_literal(LICENCE_FILE_PATTERN)}, false)",
            lines=f"if({has_legal_keyword('text')}, split(replace(text, '\\u001e', ' '), '\\n'), array())",
        ),
    )
    with_flags = with_lines.select(
        "*",
        *aliased_columns(
            legal=f"transform(lines, line -> {has_legal_keyword('line')})"
        ),
    )

    keyword_before, keyword_after = (
        " OR ".join(
            f"get(legal, at {sign} {distance})"
            for distance in range(_MAX_GAP_LINES + 1)
        )
        for sign in "-+"
    )
    masked_lines = f"transform(lines, (line, at) -> if(({keyword_before}) AND ({keyword_after}), line || '\\n', '\\u001e'))"
    blocks = f"split(array_join({masked_lines}, ''), '\\n?\\u001e+|\\n$')"
    legal_lines = "filter(lines, (line, at) -> legal[at])"
    sentences = f"flatten(transform({legal_lines}, line -> split(line, '(?<=[.!?]) +(?=[a-z])')))"
    passages = f"concat({blocks}, {legal_lines}, {sentences})"
    notices = (
        f"array_distinct(filter({passages}, passage -> {has_legal_keyword('passage')}))"
    )
    whole_text = "if(is_licence_file AND size(lines) > 0, text, NULL)"
    return with_flags.select(
        "doc_id",
        "path",
        "directory",
        "is_licence_file",
        *aliased_columns(
            notices=notices, whole_text=whole_text, file="monotonically_increasing_id()"
        ),
    )


def _compute_term_frequencies(
    texts: DataFrame, keys: list[str], text_column: str
) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram ``term`` in each text."""
    words = texts.select(
        *keys,
        *aliased_columns(
            words=f"regexp_extract_all(lower({text_column}), {text_literal(_WORD)}, 0)"
        ),
    )
    bigrams = "transform(words, (word, at) -> word || ' ' || get(words, at + 1))"
    terms = words.selectExpr(
        *keys, f"explode(concat(words, array_compact({bigrams}))) AS term"
    )
    return terms.groupBy(*keys, "term").agg(*aliased_columns(tf="1 + ln(count(*))"))


def _match_nearest_ancestor(
    directories: DataFrame, directory_matches: DataFrame
) -> DataFrame:
    """Return each directory's own licence match, falling back to the nearest ancestor that has one."""
    depths = directories.selectExpr(
        "directory", "explode(sequence(0, size(directory))) AS depth"
    )
    ancestors = depths.select(
        "*", *aliased_columns(ancestor="slice(directory, 1, depth)")
    )
    ancestor_matches = skew_safe_join(
        ancestors,
        directory_matches.withColumnRenamed("directory", "ancestor"),
        ["ancestor"],
    )
    return ancestor_matches.groupBy("directory").agg(
        *aliased_columns(inherited="max_by(match, depth)")
    )
