"""Redact personal data and the terms that could re-identify it, using only built-in Spark expressions.

Regexes detect the protected entities: e-mail and IP addresses, card and phone numbers. Masking
them is not enough, because a surname or street that only co-occurs with one address in the corpus
still identifies that address. Following Sánchez and Batet (2016, "C-sanitized"), a term ``t`` discloses

    PMI(c; t) / IC(c) = 1 - log P(c | t) / log P(c)

of the information content of an entity ``c``: 0 if they are independent, and 1 if the term implies
the entity. Probabilities are relative document frequencies over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import once, optimizer_barrier
from landfall.llm.frames import row_key, text_column, with_struct_fields, join_findings
from landfall.llm.spans import between, matches, running, span
from landfall.operators.skew import skew_aware_join
from landfall.scratch import materialize, new_scratch_path, scratch_scope

TERM = "term"
REMOVED = "[REMOVED]"
# Broadcast up to this many revealing terms (9 bytes each). Larger sets use a salted shuffle join.
MAX_BROADCAST_TERMS = 1_000_000

_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class EntityKind:
    """An entity type: Java regex ``pattern`` matches that pass ``is_valid``, grouped into entities by ``identity``."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower
    # A substring of every match, used as a pre-filter because it is much cheaper than the regex.
    hint: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_value),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.length(digits).between(13, 19) & (total % 10 == 0)

    return once(_extract_digits(value), is_valid)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    EntityKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    EntityKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
        hint="+",
    ),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    kinds: Sequence[EntityKind] = ENTITY_KINDS
    # A term whose disclosure for any entity reaches this threshold is redacted throughout the corpus.
    max_disclosure: float = 0.95
    # Minimum distinct texts with both the entity and the term (outside mentions). Filters out chance co-occurrences.
    min_texts: int = 3
    # Terms are generalised to a prefix of this length, or removed if the prefix could still disclose too much.
    prefix_length: int = 2


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the personal data ``spans`` found in each full text, and the redacted ``sanitised_text``.

    Each span has ``start`` and ``end`` code point offsets, a ``kind`` and a ``replacement``. Entity spans
    come first, ordered by kind and start, and are replaced with a placeholder such as ``[EMAIL]``.
    Spans of kind ``term`` follow; see ``revealing_terms``. When spans overlap, the earliest supplies
    the replacement, with ties going to the longest. Null text has no spans and stays null.
    """
    spark = docs.sparkSession
    path = new_scratch_path(spark, "revealing-terms")
    with scratch_scope(spark):
        terms = revealing_terms(docs, policy, text).select(
            F.xxhash64(TERM).alias(TERM), "generalise"
        )
        findings = materialize(
            _find_docs_with_terms(docs, materialize(terms), key, text), path
        )
    joined, findings_col = join_findings(docs, findings, key, text)

    def build_result(spans: Column) -> Column:
        return F.struct(
            spans.alias("spans"),
            _replace_spans(text_column(text), spans).alias("sanitised_text"),
        )

    entity_spans = F.transform(
        _extract_mentions(text_column(text), policy.kinds),
        lambda m: m.dropFields("entity"),
    )
    spans = F.concat(
        entity_spans,
        _term_spans(text_column(text), F.col(findings_col), policy.prefix_length),
    )
    return with_struct_fields(joined, once(spans, build_result)).drop(findings_col)


def revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy(), text: str = "text"
) -> DataFrame:
    """Return each lowercase ``term`` to redact, with its maximum ``disclosure`` and a ``generalise`` flag.

    A term and an entity co-occur if they appear in the same document, at any distance.
    Entities present in every document have no information content and are ignored.
    """
    texts = docs.select(text_column(text).alias("text"))
    n_docs = texts.count()
    distinct_terms = texts.select(
        F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias(TERM)
    )
    term_counts = materialize(
        distinct_terms.groupBy(TERM).agg(F.count("*").alias("n_term"))
    )

    pair_counts = (
        _pairs(
            materialize(_find_texts_with_entities(texts, policy.kinds)),
            term_counts,
            n_docs,
            policy,
        )
        .groupBy("entity", "n_entity", TERM, "n_term")
        .agg(F.sum("copies").alias("n_both"), F.count_if("is_outside").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
        # For equal co-occurrence counts the rarest entity scores highest, so collapse them to cut rows for common terms.
        .groupBy(TERM, "n_term", "n_both")
        .agg(
            F.min("n_entity").alias("n_entity"), F.max("n_entity").alias("n_commonest")
        )
    )

    def compute_disclosure(n_both: Column, n_term: Column, n_entity: Column) -> Column:
        return 1 - F.log(F.least(n_both / n_term, F.lit(1.0))) / F.log(
            n_entity / n_docs
        )

    prefix = F.substring(TERM, 1, policy.prefix_length).alias("prefix")
    scored = pair_counts.select(
        "*",
        prefix,
        compute_disclosure(F.col("n_both"), F.col("n_term"), F.col("n_entity")).alias(
            "disclosure"
        ),
    )
    # Worst case: a prefix is only as frequent as its most common term, and co-occurs with every entity mention.
    prefix_counts = materialize(
        term_counts.groupBy(prefix).agg(F.max("n_term").alias("n_prefix"))
    )
    worst_case_disclosure = compute_disclosure(
        F.col("n_commonest"), F.col("n_prefix"), F.col("n_entity")
    )
    is_prefix_safe = (worst_case_disclosure < policy.max_disclosure) & (
        F.col("prefix") != F.col(TERM)
    )
    flagged_terms = materialize(
        scored.filter(F.col("disclosure") >= policy.max_disclosure)
    )
    by_term = skew_aware_join(flagged_terms, prefix_counts, ["prefix"]).groupBy(TERM)
    return by_term.agg(
        F.max("disclosure").alias("disclosure"),
        F.bool_and(is_prefix_safe).alias("generalise"),
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _extract_mentions(text: Column, kinds: Sequence[EntityKind]) -> Column:
    def extract_for_kind(kind: EntityKind) -> Column:
        def to_mention(match: Column) -> Column:
            entity_hash = F.xxhash64(F.lit(kind.name), kind.identity(match["value"]))
            fields = {
                "kind": F.lit(kind.name),
                "replacement": F.lit(f"[{kind.name.upper()}]"),
            }
            return span(match["start"], match["end"], **fields, entity=entity_hash)

        valid_matches = F.filter(
            matches(text, kind.pattern), lambda match: kind.is_valid(match["value"])
        )
        return F.when(
            text.contains(kind.hint), F.transform(valid_matches, to_mention)
        ).otherwise(F.array())

    return F.concat(*map(extract_for_kind, kinds))


def _find_texts_with_entities(
    texts: DataFrame, kinds: Sequence[EntityKind]
) -> DataFrame:
    """Deduplicate texts with ``entities``, counting ``copies`` and listing terms ``outside`` or only ``inside`` them."""
    with_mentions = texts.withColumn(
        "mentions",
        optimizer_barrier(F.sort_array(_extract_mentions(F.col("text"), kinds))),
    )
    gap_terms = F.transform(between(F.col("text"), F.col("mentions")), _extract_terms)
    with_gaps = with_mentions.filter(F.size("mentions") > 0).withColumn(
        "gaps", optimizer_barrier(F.flatten(gap_terms))
    )
    summaries = with_gaps.select(
        F.xxhash64("text").alias("content"),
        F.array_distinct("mentions.entity").alias("entities"),
        F.array_intersect(_extract_terms(F.col("text")), "gaps").alias("outside"),
        F.array_except(_extract_terms(F.col("text")), "gaps").alias("inside"),
    )
    return summaries.groupBy(summaries.columns).agg(F.count("*").alias("copies"))


def _pairs(
    entity_texts: DataFrame,
    term_counts: DataFrame,
    n_docs: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return the (entity, term) pairs in each distinct text, pruning those that cannot affect the result.

    A term reaches the threshold if ``n_both >= n_term * P(c) ** (1 - max_disclosure)``, so ``n_both <= n_entity``
    gives an upper bound on ``n_term``. Entities that occur in exactly the same texts have the same disclosure,
    so only one representative is kept. This avoids a quadratic blow-up on duplicated address lists.
    """
    mentions = entity_texts.select(
        "content", "copies", F.explode("entities").alias("entity")
    )
    p_entity = F.col("n_entity") / n_docs
    entities = materialize(
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("n_entity"),
            F.count("*").alias("texts"),
            F.bit_xor("content").alias("digest"),
        )
        .filter((F.col("texts") >= policy.min_texts) & (F.col("n_entity") < n_docs))
        .groupBy("n_entity", "texts", "digest")
        .agg(F.min("entity").alias("entity"))
        .select(
            "entity",
            "n_entity",
            F.ceil(F.col("n_entity") / p_entity ** (1 - policy.max_disclosure)).alias(
                "bound"
            ),
        )
    )
    mentions = materialize(skew_aware_join(mentions, entities, ["entity"]))
    max_bound = entities.agg(F.max("bound")).first()[0] or 0
    candidates = term_counts.filter(
        F.col("n_term").between(policy.min_texts, max_bound)
    )

    term_groups = F.explode(
        F.create_map(F.lit(True), "outside", F.lit(False), "inside")
    ).alias("is_outside", "terms")
    words = entity_texts.join(mentions, "content", "left_semi").select(
        "content", term_groups
    )
    words = materialize(
        words.select("content", "is_outside", F.explode("terms").alias(TERM))
    )
    return (
        skew_aware_join(words, candidates, [TERM])
        .join(mentions, "content")
        .filter(F.col("n_term") <= F.col("bound"))
    )


def _find_docs_with_terms(
    docs: DataFrame, terms: DataFrame, key: str, text: str
) -> DataFrame:
    """Return a map of term hash to ``generalise`` flag for each document containing any of the hashed ``terms``."""
    keyed = docs.select(
        row_key(key, text).alias("document"), text_column(text).alias("text")
    )
    words = keyed.select(
        "document", F.explode(_extract_terms(F.col("text"))).alias(TERM)
    ).withColumn(TERM, F.xxhash64(TERM))
    if terms.count() <= MAX_BROADCAST_TERMS:
        matched = words.join(F.broadcast(terms), TERM)
    else:
        matched = skew_aware_join(words.distinct(), terms, [TERM], skewed_like=words)
    return matched.groupBy("document").agg(
        F.map_from_entries(F.collect_set(F.struct(TERM, "generalise"))).alias("found")
    )


def _term_spans(text: Column, generalise_by_term: Column, prefix_length: int) -> Column:
    def match_term(word: Column, term: Column) -> Column:
        def build_span(should_generalise: Column) -> Column:
            generalised = F.concat(
                F.substring(word["value"], 1, prefix_length), F.lit("*")
            )
            fields = {
                "kind": F.lit(TERM),
                "replacement": F.when(should_generalise, generalised).otherwise(
                    REMOVED
                ),
            }
            return F.when(
                should_generalise.isNotNull(),
                span(word["start"], word["end"], **fields),
            )

        return once(F.try_element_at(generalise_by_term, F.xxhash64(term)), build_span)

    spans = F.array_compact(
        F.zip_with(matches(text, _WORD), _extract_terms(text), match_term)
    )
    return F.when(generalise_by_term.isNotNull(), spans).otherwise(F.array())


def _replace_spans(text: Column, spans: Column) -> Column:
    def splice(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(running(sorted_spans["end"], F.greatest), 0)
        replacements = F.zip_with(
            sorted_spans,
            max_ends,
            lambda s, end: F.when(s["start"] >= end, s["replacement"]),
        )
        return F.array_join(
            F.zip_with(
                between(text, sorted_spans),
                replacements,
                lambda a, b: F.concat_ws("", a, b),
            ),
            "",
        )

    def compare_spans(a: Column, b: Column) -> Column:
        return F.when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(
            a["start"] - b["start"]
        )

    return F.when(
        F.size(spans) > 0, once(F.array_sort(spans, compare_spans), splice)
    ).otherwise(text)
