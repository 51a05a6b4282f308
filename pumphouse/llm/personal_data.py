"""Personal data in texts, by bootstrapped contextual extraction, with SQL functions alone.

Validated e-mail addresses, IP addresses, card numbers and phone numbers are the base. They also
seed a bootstrap in the manner of Agichtein and Gravano's Snowball (2000). Every string that looks
like an identifier is an instance, and the words around it form patterns. Scores then pass back and
forth over the graph of patterns and instances: a pattern is reliable if most of its instances are
known to be of one kind, and an instance becomes known if it tends to occur in reliable patterns.
That finds what the base formats miss, such as a local phone number after "call me on".
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumphouse.llm.batches import sanitize_text
from pumphouse.llm.spans import let, matches, replace_spans
from pumphouse.sources.scratch import materialise


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(character: Column, from_right: Column) -> Column:
        product = (F.ascii(character) - ord("0")) * (1 + from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Each base kind's format and validation. Possessive quantifiers and the guards in front do not
# change what matches; they keep long runs from taking quadratic time or overflowing the stack.
BASE_KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

# What may be an identifier: groups of digits, or one token with a digit or an at sign in it.
_INSTANCE_PATTERN = (
    r"\+?\(?(?<![0-9])[0-9]++(?:[ ().-]{1,2}+[0-9]++)++"
    r"|(?<![A-Za-z0-9._%+/-])(?=[A-Za-z._%+/-]*+[0-9@])"
    r"[A-Za-z0-9]++(?:[._%+@/-]++[A-Za-z0-9]++)*+"
)
_MIN_INSTANCE_CHARS = 6
_MAX_UNHASHED_CHARS = 256
# An instance assigned to one of these names is a seed of the kind 'secret'.
_SECRET_PREFIX_PATTERN = (
    r"""(?i)(token|secret|password|api[_-]?key)["']? ?[=:] ?["']?\z"""
)


@dataclass(frozen=True)
class BootstrapConfig:
    """How cautious the bootstrap is.

    A pattern's score is the summed confidence of its instances of one kind, over the number of all
    its instances plus ``doubt``; from ``min_pattern_score`` it is reliable. An instance is
    accepted, with the score of its best pattern as confidence, if its patterns score
    ``min_instance_score`` on average. That keeps out common strings that only stray into a reliable
    pattern.
    """

    iterations: int = 3
    min_pattern_score: float = 0.7
    min_instance_score: float = 0.1
    doubt: float = 3.0


def _prefilter_text(text: Column) -> Column:
    """The text, or nothing if it cannot hold an identifier, which spares most prose the search."""
    return F.when(text.rlike("[0-9@]"), sanitize_text(text)).otherwise("")


def _build_span(match: Column, kind: Column, is_base: bool) -> Column:
    """Spans sort by start, then by the order of the base kinds, then any other kind."""
    order = F.array_position(F.array_append(F.lit(list(BASE_KINDS)), kind), kind)
    return F.struct(
        match["start"].alias("start"),
        order.alias("order"),
        match["end"].alias("end"),
        kind.alias("kind"),
        F.lit(is_base).alias("is_base"),
    )


def _find_base_spans(text: Column) -> Column:
    def of_kind(searched: Column, kind: str) -> Column:
        pattern, is_valid = BASE_KINDS[kind]
        valid = F.filter(
            matches(searched, pattern), lambda match: is_valid(match["value"])
        )
        return F.transform(
            valid, lambda match: _build_span(match, F.lit(kind), is_base=True)
        )

    return let(
        _prefilter_text(text),
        lambda own: F.concat(*(of_kind(own, kind) for kind in BASE_KINDS)),
    )


def _row_key(doc_id: Column, text: Column) -> Column:
    """Equal for rows that have the same spans, and joinable even where the id is null."""
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def _instance_key(value: Column) -> Column:
    """The value, or a hash if it is long, so that the rows of the graph stay small."""
    hashed = F.concat(F.lit("#"), F.sha2(value.cast("string"), 256))
    return F.when(F.length(value) > _MAX_UNHASHED_CHARS, hashed).otherwise(value)


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Every occurrence of an instance, with its patterns, and its kind if it is a seed."""
    value, before = F.col("value"), F.lower("before")
    # A pattern also names the instance's coarse shape, so numbers do not vouch for addresses.
    slot = (
        F.when(value.contains("@"), "<address>")
        .when(value.rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )
    word_before = F.regexp_substr(before, F.lit(r"\p{L}++\P{L}*+\z"))
    words_before = F.regexp_substr(before, F.lit(r"\p{L}++\P{L}++\p{L}++\P{L}*+\z"))
    word_after = F.regexp_substr(F.lower("after"), F.lit(r"\A\P{L}*+\p{L}++"))
    patterns = F.array(
        F.concat(word_before, slot),
        F.concat(words_before, slot),
        F.concat(word_before, slot, word_after),
    )
    base_kinds = (
        F.when(value.rlike(rf"\A(?:{pattern})\z") & is_valid(value), kind)
        for kind, (pattern, is_valid) in BASE_KINDS.items()
    )
    return (
        documents.select(
            _row_key(F.col("doc_id"), F.col("text")).alias("key"),
            F.inline(
                let(
                    _prefilter_text(F.col("text")),
                    lambda text: matches(text, _INSTANCE_PATTERN),
                )
            ),
        )
        .filter(F.length(value) >= _MIN_INSTANCE_CHARS)
        .select(
            "key",
            _instance_key(value).alias("value"),
            F.struct("start", "end").alias("place"),
            F.array_compact(patterns).alias("patterns"),
            F.coalesce(*base_kinds).alias("base_kind"),
            F.when(before.rlike(_SECRET_PREFIX_PATTERN), "secret").alias("cued_kind"),
        )
    )


def _propagate_scores(
    edges: DataFrame, scored: DataFrame, sender: str, receiver: str
) -> DataFrame:
    """Pass scores along the edges: each receiver's ``degree`` and its best supported ``kind``."""
    return (
        edges.join(scored, sender, "left")
        .groupBy(receiver, "kind")
        .agg(
            F.count("*").alias("n"),
            F.sum("score").alias("mass"),
            F.max("score").alias("best"),
        )
        .groupBy(receiver)
        .agg(
            F.sum("n").alias("degree"),
            F.max(F.struct("mass", "best", "kind")).alias("top"),
        )
        .select(receiver, "degree", "top.*")
    )


def bootstrap_instances(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Grow seeds of ``value`` and ``kind`` over distinct edges of ``value`` and ``pattern``.

    Returns ``value``, ``kind`` and ``score`` of the seeds and of all instances accepted since.
    Scores are decimals, so that their sums do not depend on the order of the rows.
    """
    score_type = "decimal(7,6)"
    certain = F.lit(1).cast(score_type).alias("score")
    known = materialise(
        seeds.dropna().groupBy("value").agg(F.min("kind").alias("kind"), certain),
        "instances",
    )
    for _ in range(settings.iterations):
        reliability = F.col("mass") / (F.col("degree") + settings.doubt)
        patterns = materialise(
            _propagate_scores(edges, known, "value", "pattern")
            .select("pattern", "kind", reliability.cast(score_type).alias("score"))
            .filter(F.col("score") >= settings.min_pattern_score),
            "patterns",
        )
        accepted = materialise(
            _propagate_scores(edges, patterns, "pattern", "value")
            .filter(F.col("mass") >= settings.min_instance_score * F.col("degree"))
            .join(known, "value", "left_anti")
            .select("value", "kind", F.col("best").alias("score")),
            "instances",
        )
        if accepted.isEmpty():
            break
        known = known.union(accepted)
    return known


def _with_spans(
    documents: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Each document as the struct ``row``, beside its sorted ``spans``."""
    mentions = materialise(_extract_mentions(documents), "mentions")
    edges = mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    all_seeds = mentions.select(
        "value", F.coalesce("base_kind", "cued_kind").alias("kind")
    )
    if seeds is not None:
        given = seeds.select(_instance_key(F.col("value")), "kind")
        all_seeds = all_seeds.union(given)
    known = bootstrap_instances(
        materialise(edges, "pattern-graph"), all_seeds, settings
    )
    discovered = materialise(
        mentions.filter(F.isnull("base_kind"))
        .join(known, "value")
        .groupBy("key")
        .agg(
            F.collect_set(
                _build_span(F.col("place"), F.col("kind"), is_base=False)
            ).alias("more")
        ),
        "discovered-spans",
    )
    rows = documents.select(
        _row_key(F.col("doc_id"), F.col("text")).alias("key"),
        F.struct("*").alias("row"),
        _find_base_spans(F.col("text")).alias("base"),
    )
    spans = F.array_sort(F.flatten(F.array_compact(F.array("base", "more"))))
    return rows.join(discovered, "key", "left").select(
        "row", F.transform(spans, lambda span: span.dropFields("order")).alias("spans")
    )


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Each row's ``doc_id`` and ``spans`` of ``start``, ``end``, ``kind`` and ``is_base``.

    Base spans are the leftmost matches of each base format that pass its validation; kinds may
    overlap. The other spans are all occurrences of the instances that the bootstrap ends up with.
    ``seeds`` may add known identifiers of any kind, as ``value`` and ``kind``.

    Null and empty texts have no spans. An instance counts once for a pattern however often it is
    copied, and a tie between kinds goes to the last by name. Repeated rows and rows without an id
    get their spans like any other, and an empty table gives no rows.
    """
    found = _with_spans(documents.select("doc_id", "text"), seeds, settings)
    return found.select("row.doc_id", "spans")


def redact_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """The documents with a marker such as ``[EMAIL]`` for each span of :func:`find_personal_data`.

    All rows and columns stay, and texts without spans, null ones included, stay as they are.
    """
    text = replace_spans(
        F.col("row.text"),
        F.col("spans"),
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )
    redacted = F.col("row").withField("text", text).alias("row")
    return _with_spans(documents, seeds, settings).select(redacted).select("row.*")
