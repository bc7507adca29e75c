"""Finding and hiding personal data, and the terms that give it away, with built-in functions only.

Identifiers that patterns find are the protected entities. How much a term discloses of one is their
pointwise mutual information over the entity's information content, as in Sanchez and Batet,
"C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016): 0 for a term that is
independent of the entity, and 1 for a term that never occurs without it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.columns import evaluate_once
from tickhouse.llm.documents import (
    document_key,
    on_all_cores,
    spread_join,
    stored,
    text_or_empty,
    row_as_struct,
)
from tickhouse.llm.spans import find_match_spans, replace_spans
from tickhouse.llm.sparse_joins import bloom_prefilter, sparse_join

# The look-behinds and possessive repeats change no match. They keep a very long word from taking
# quadratic time, and a very long number from overflowing the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
DIGITS, TERM = "digits", "term"

# How payment cards are printed: in one piece, in fours, or as four, six and the rest.
_FORMATTED_CARD_PATTERN = (
    r"[3-6][0-9]{3}(?:[0-9]{10,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
)
_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"


def disclosure_scores(docs: DataFrame, min_contexts: int = 3) -> DataFrame:
    """Each ``term`` that accompanies an identifier, with the most ``disclosure`` it has of one.

    Probabilities are shares of all documents. A term accompanies an identifier if it stands
    anywhere in the same document. That must happen in ``min_contexts`` differently worded
    documents, since any rare word that meets an identifier once would seem to give it away.
    """
    scanned = _with_identifier_spans(on_all_cores(docs.select("text")))
    named = F.transform(
        "identifiers",
        lambda found: F.xxhash64(found["kind"], _normalise_identifier(found)),
    )
    personal = stored(
        scanned.filter(F.size("identifiers") > 0)
        .select(
            F.array_distinct(named).alias("entities"),
            evaluate_once(terms=_distinct_terms()),
        )
        .withColumns(
            {"doc_no": F.monotonically_increasing_id(), "wording": F.xxhash64("terms")}
        ),
        "identifier-contexts",
    )
    # One document stands for all that hold an entity in the same wording.
    mentions = stored(
        personal.select("doc_no", "wording", F.explode("entities").alias("entity"))
        .groupBy("entity", "wording")
        .agg(F.min("doc_no").alias("doc_no"), F.count("*").alias("copies")),
        "identifier-wordings",
    )
    documents = F.sum("copies")
    wordings = F.count("*").alias("wordings")
    # Entities that always occur together give the same scores, so one stands for a whole list.
    company = F.bit_xor(F.xxhash64("wording", "copies")).alias("company")
    entities = stored(
        mentions.groupBy("entity")
        .agg(documents.alias("with_entity"), wordings, company)
        .filter(F.col("wordings") >= min_contexts)
        .groupBy("company", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("company"),
        "recurring-identifiers",
    )
    held = stored(
        spread_join(mentions, entities, "entity")
        .groupBy("doc_no")
        .agg(F.collect_list(F.struct("entity", "copies")).alias("held")),
        "recurring-mentions",
    )
    pairs = stored(
        bloom_prefilter(personal, held, "doc_no")
        .join(held, "doc_no")
        .select("terms", F.inline("held"))
        .select("entity", "copies", F.explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(documents.alias("with_both"), wordings)
        .filter(F.col("wordings") >= min_contexts),
        "identifier-terms",
    )
    # All terms are counted. In a large corpus every common one accompanies some identifier, so a
    # filter would pass ever more of the occurrences, which tasks sum before the shuffle anyway.
    occurrences = scanned.select(_explode_terms())
    terms = stored(
        occurrences.groupBy("term").agg(F.count("*").alias("with_term")), "term-counts"
    )

    prior = F.col("with_entity") / max(docs.count(), 1)
    mutual_information = F.log(F.col("with_both") / F.col("with_term") / prior)
    disclosure = F.coalesce(F.try_divide(mutual_information, -F.log(prior)), F.lit(0.0))
    counted = spread_join(spread_join(pairs, entities, "entity"), terms, "term")
    return counted.groupBy("term").agg(
        F.round(F.max(disclosure), 9).alias("disclosure")
    )


def find_personal_data(
    docs: DataFrame,
    scores: DataFrame,
    generalise_at: float = 0.8,
    remove_at: float = 0.98,
) -> DataFrame:
    """Locate identifiers and disclosing terms, given the :func:`disclosure_scores` of a corpus.

    Identifiers are the leftmost matches of ``PATTERNS``, kind by kind, that pass their kind's test:
    address parts up to 255, cards of 14 to 19 digits with a Luhn check digit, phone numbers of 10
    to 15 digits. A match that fails because a card or phone number runs into the numbers beside it
    is hidden whole, as the kind ``digits``.

    A term from ``remove_at`` up names an entity by itself and is removed from every document. One
    from ``generalise_at`` up is generalised in the documents that hold an identifier.

    Returns a row per input row: ``row`` (all its columns), ``spans`` and ``sanitised``, the text
    with each span's ``substitute``. Spans have a ``kind``, a ``start`` and an exclusive ``end`` in
    code points, and are ordered by start and then kind. They may overlap. A null text has no spans
    and an empty sanitised text. Documents without a disclosing term, and the harmless terms of the
    others, are filtered out ahead of the joins.
    """
    lowest = min(generalise_at, remove_at)
    risky = stored(scores.filter(F.col("disclosure") >= lowest), "risky-terms")
    keyed = on_all_cores(docs).select(
        row_as_struct(docs), evaluate_once(key=document_key())
    )
    is_removed = F.col("disclosure") >= remove_at
    is_personal = (F.size("identifiers") > 0).alias("is_personal")
    occurrences = _with_identifier_spans(keyed.select("key", "row.text")).select(
        "key", is_personal, _explode_terms()
    )
    suspects = stored(bloom_prefilter(occurrences, risky, "term"), "risky-occurrences")
    verdicts = stored(
        spread_join(suspects, risky, "term")
        .filter(is_removed | F.col("is_personal"))
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("term", is_removed))).alias(
                "is_removed"
            )
        ),
        "risky-documents",
    )

    def verdict(word: Column) -> Column:
        return F.try_element_at("is_removed", F.lower(word["value"]))

    def term_span(word: Column) -> Column:
        return _make_span(
            word,
            TERM,
            F.when(verdict(word), "").otherwise(_generalise_term(word["value"])),
        )

    words = find_match_spans(_mask_identifiers(), F.lit(f"[{_TERM_CHARACTERS}]+"))
    terms = F.transform(
        F.filter(words, lambda word: verdict(word).isNotNull()), term_span
    )
    spans = F.when(F.isnull("is_removed"), F.col("identifiers")).otherwise(
        F.sort_array(F.concat("identifiers", terms))
    )
    sanitised = replace_spans(
        F.col("text"), F.col("spans"), lambda span, _: span["substitute"]
    )
    judged = sparse_join(keyed, verdicts, "key", "left")
    return (
        _with_identifier_spans(judged.select("row", "is_removed", "row.text"))
        .select("row", "text", evaluate_once(spans=spans))
        .select("row", "spans", sanitised.alias("sanitised"))
    )


def sanitise(found: DataFrame) -> DataFrame:
    """The documents of :func:`find_personal_data` with their sanitised texts.

    A column ``n_chars`` follows the new text. Rows without spans stay exactly as they were.
    """
    changed = F.col("row").withField("text", F.col("sanitised"))
    if "n_chars" in found.schema["row"].dataType.names:
        changed = changed.withField("n_chars", F.length("sanitised"))
    row = F.when(F.size("spans") > 0, changed).otherwise(F.col("row"))
    return found.select(evaluate_once(row=row)).select("row.*")


def _with_identifier_spans(rows: DataFrame) -> DataFrame:
    """Make ``text`` non-null and add the spans of its ``identifiers``."""
    text = F.col("text")

    def of_kind(kind: str) -> Column:
        candidates = find_match_spans(text, F.lit(PATTERNS[kind]))
        return F.array_compact(
            F.transform(candidates, lambda match: _identifier_span(match, kind))
        )

    found = F.sort_array(F.concat(*map(of_kind, KINDS)))
    identifiers = F.when(text.rlike("[0-9@]"), found).otherwise(F.array())
    others = [name for name in rows.columns if name != "text"]
    readable = rows.select(*others, evaluate_once(text=text_or_empty()))
    return readable.select("*", evaluate_once(identifiers=identifiers))


def _identifier_span(match: Column, kind: str) -> Column:
    """The span that a match of a kind's pattern gives; null if it holds no identifier."""
    value = match["value"]
    span = F.when(
        _is_valid(kind, value), _make_span(match, kind, F.lit(f"[{kind.upper()}]"))
    )
    return span.when(
        _contains_valid_identifier(kind, value),
        _make_span(match, DIGITS, F.lit("[NUMBER]")),
    )


def _make_span(found: Column, kind: str, substitute: Column) -> Column:
    return F.struct(
        found["start"].alias("start"),
        F.lit([*KINDS, DIGITS, TERM].index(kind)).alias("kind_no"),
        found["end"].alias("end"),
        F.lit(kind).alias("kind"),
        found["value"].alias("value"),
        substitute.alias("substitute"),
    )


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        octet = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(octet))
    if kind == "card":
        digits = _extract_digits(value)
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(
            False
        )
    if kind == "phone":
        return F.length(_extract_digits(value)).between(10, 15)
    return F.lit(True)


def _contains_valid_identifier(kind: str, value: Column) -> Column:
    """Whether some whole groups of a match's digits would be a valid identifier by themselves."""
    if kind == "card":
        cards = F.regexp_extract_all(
            value, F.lit(f"(?<![0-9])(?=({_FORMATTED_CARD_PATTERN})(?![0-9]))"), 1
        )
        return F.exists(cards, lambda card: _passes_luhn(_extract_digits(card)))
    if kind == "phone":
        return value.rlike(r"^\+(?:[ ().-]*+[0-9]){10,15}(?![0-9])")
    return F.lit(False)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        scaled = digit.cast("int") * (place % 2 + 1)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    worths = F.transform(F.split(F.reverse(digits), ""), worth)
    return F.aggregate(worths, F.lit(0), lambda total, more: total + more) % 10 == 0


def _normalise_identifier(found: Column) -> Column:
    """An identifier without the differences of case and spacing between its mentions."""
    is_number = found["kind"].isin("card", "phone")
    return F.when(is_number, _extract_digits(found["value"])).otherwise(
        F.lower(found["value"])
    )


def _generalise_term(word: Column) -> Column:
    """The class that a term is generalised to."""
    return (
        F.when(word.rlike(r"^\p{N}+$"), "[NUMBER]")
        .when(word.rlike(r"\p{N}"), "[CODE]")
        .when(word.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )


def _mask_identifiers() -> Column:
    """The text with spaces in place of its identifiers, so that all offsets stay."""
    space = F.lit(" ")
    return replace_spans(
        F.col("text"), F.col("identifiers"), lambda _, n: F.repeat(space, n)
    )


def _tokenize(text: Column) -> Column:
    return F.split(F.lower(text), f"[^{_TERM_CHARACTERS}]+")


def _distinct_terms() -> Column:
    return F.array_remove(F.array_distinct(_tokenize(_mask_identifiers())), "")


def _explode_terms() -> Column:
    return F.explode(_distinct_terms()).alias("term")
