"""Detect and mask PII, along with the terms that could re-identify it after masking.

Each regex-matched address or number is a protected entity. Following Sánchez and Batet (2016),
a term discloses the fraction PMI(term, entity) / IC(entity) of an entity's information, estimated
from the documents in which they co-occur within a context window. This score approaches 1 if the
term never occurs without the entity (a rare surname, for example) and is 0 if the two are
independent. The estimate is smoothed, so a single co-occurrence counts but scores lower than many.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stationcast.llm.batches import Batches, SpanHashes, Words, map_texts, slice_batches
from stationcast.llm.columns import (
    KEY_TYPE,
    WHITESPACE,
    document_key,
    with_document_key,
)
from stationcast.llm.pii_patterns import find_patterns
from stationcast.llm.salting import join_salted, salt, collect_salts
from stationcast.llm.storage import ScratchDir, prevent_broadcast, store
from stationcast.operators.joins import Lookup

# Texts are ASCII-lowercased and split into terms on these characters.
SEPARATORS = WHITESPACE + string.punctuation
# Fixed size (2 MB) of the bitmap that prefilters terms. An exact join then removes false positives.
FILTER_BITS = 1 << 24
# A large corpus saturates the bitmap, so a list of common terms (at most 8 MB) is also skipped.
COMMON_TERMS = 1 << 20

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "replacement": pa.string(),
    }
)
_MENTION = pa.struct(
    {"kind": pa.string(), "entity": pa.int64(), "terms": pa.list_(pa.int64())}
)
_SCAN = pa.struct(
    {"spans": pa.list_(_SPAN), "family": pa.int64(), "mentions": pa.list_(_MENTION)}
)


@dataclass(frozen=True)
class DisclosureThresholds:
    """Thresholds for deciding whether a term discloses an entity.

    A term with a disclosure score of at least ``generalise`` is replaced by a placeholder for the
    kind of entity it discloses. At ``remove`` or above, it is deleted without a placeholder. Ties
    between kinds go to the alphabetically last.

    A term co-occurs with an entity if it is within ``context_words`` of it. ``smoothing`` is a
    pseudo-count of rows in which the entity occurs at its prior rate. A term is masked in all
    documents once it co-occurs with the entity in ``min_texts`` dissimilar texts. With less
    evidence it is masked only in documents that contain PII, since other occurrences are likely to
    be coincidental.
    """

    generalise: float = 0.9
    remove: float = 0.99
    min_texts: int = 3
    context_words: int = 20
    smoothing: float = 0.25


def find_personal_data(
    docs: DataFrame, thresholds: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Return each row's key ``doc``, its ``doc_id`` and the ``spans`` to mask.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``replacement``.
    Spans are ordered by kind (email, ip, card, phone, generalised, removed) and then by start.

    Null and empty texts have no spans. Rows with null or duplicate ids are processed normally.
    Duplicate texts count towards frequencies but not as independent evidence. Other columns are
    ignored, and empty input returns no rows. Texts of any length are scanned three times and never
    shuffled.
    """
    texts = docs.select(document_key().alias("doc"), "doc_id", "text")
    scan = map_texts(
        partial(_scan, thresholds.context_words), from_arrow_type(_SCAN), "text"
    )
    with ScratchDir(docs.sparkSession, "disclosure") as scratch:
        scans = texts.select(
            "doc", "doc_id", F.xxhash64("text").alias("version"), scan.alias("scan")
        )
        scans = scratch.store(scans.select("*", "scan.*").drop("scan"))
        co_occurrences = scratch.store(
            _count_co_occurrences(scans, thresholds.min_texts)
        )
        frequencies = scratch.store(_document_frequencies(texts, co_occurrences))
        risky = Lookup(
            _find_disclosing_terms(scans, co_occurrences, frequencies, thresholds),
            ["term"],
        )
        locate_terms = partial(
            _locate_terms, _term_filter(risky.table), _harmless(frequencies, risky)
        )
        term_offsets = texts.mapInArrow(
            locate_terms, f"doc {KEY_TYPE}, term long, start int, end int"
        )
        span = F.struct("kind", "start", "end", "replacement", "everywhere")
        terms = (
            risky.attach(term_offsets)
            .groupBy("doc")
            .agg(F.collect_set(span).alias("terms"))
        )

        def should_mask(term: Column) -> Column:
            overlaps_entity = F.exists(
                "spans", lambda s: (s.start < term.end) & (term.start < s.end)
            )
            return (term.everywhere | (F.size("spans") > 0)) & ~overlaps_entity

        term_spans = F.transform(
            F.filter("terms", should_mask), lambda term: term.dropFields("everywhere")
        )
        spans = F.coalesce(F.concat("spans", F.sort_array(term_spans)), "spans").alias(
            "spans"
        )
        doc_spans = scans.join(prevent_broadcast(terms), "doc", "left").select(
            "doc", "doc_id", spans
        )
        return store(doc_spans, "pii-spans")


def sanitise(
    docs: DataFrame, thresholds: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Return every row with its ``spans`` masked in ``text``. Null texts stay null.

    Overlapping spans are merged and use the first span's replacement. Other columns pass through
    unchanged.
    """
    doc_spans = (
        find_personal_data(docs, thresholds)
        .select("doc", "spans")
        .dropDuplicates(["doc"])
    )
    masked_row = F.col("row").withField(
        "text", map_texts(_mask_spans, "string", "row.text", "spans")
    )
    joined = with_document_key(docs, "spans").join(prevent_broadcast(doc_spans), "doc")
    return joined.select(masked_row.alias("row"), "spans").select("row.*", "spans")


def _find_disclosing_terms(
    scans: DataFrame,
    co_occurrences: DataFrame,
    frequencies: DataFrame,
    thresholds: DisclosureThresholds,
) -> DataFrame:
    """Return the terms that disclose an entity, with the masking rule for each."""
    mentions = scans.select(F.inline("mentions"))
    entity_counts = mentions.groupBy("entity").agg(F.count("*").alias("n_entity"))
    pair_stats = co_occurrences.select("*", salt("entity", "term"))
    for key, counts in (("entity", entity_counts), ("term", frequencies)):
        key_salts = (
            co_occurrences.select(key, salt("entity", "term"))
            .groupBy(key)
            .agg(collect_salts())
        )
        pair_stats = join_salted(
            pair_stats, key_salts.join(prevent_broadcast(counts), key), [key]
        )

    prior = F.col("n_entity") / max(1, scans.count())
    smoothing = thresholds.smoothing
    posterior = (F.col("n_both") + smoothing * prior) / (F.col("n_term") + smoothing)
    information_content = -F.log2(prior)
    pmi = information_content + F.log2(posterior)
    disclosures = pair_stats.withColumn(
        "disclosure", F.try_divide(pmi, information_content)
    )
    max_disclosures = (
        disclosures.where(F.col("disclosure") >= thresholds.generalise)
        .groupBy("term")
        .agg(
            F.max(F.struct("disclosure", "kind")).alias("worst"),
            F.bool_or("independent").alias("everywhere"),
        )
    )
    is_removed = F.col("worst.disclosure") >= thresholds.remove
    placeholder = F.format_string("[%s-RELATED]", F.upper("worst.kind"))
    return max_disclosures.select(
        "term",
        "everywhere",
        F.when(is_removed, "removed").otherwise("generalised").alias("kind"),
        F.when(is_removed, "").otherwise(placeholder).alias("replacement"),
    )


def _count_co_occurrences(scans: DataFrame, min_texts: int) -> DataFrame:
    """Count rows per entity-term pair, and flag pairs that occur in enough dissimilar texts."""
    family_counts = (
        scans.select("family", "version", F.inline("mentions"))
        .select("*", F.explode("terms").alias("term"))
        .groupBy("kind", "entity", "term", "family")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("version").cast("double").alias("n"),
        )
    )
    # Effective number of families (inverse Simpson index): near 1 if most texts are similar.
    n_families = F.sum("n") ** 2 / F.sum(F.col("n") ** 2)
    return family_counts.groupBy("kind", "entity", "term").agg(
        F.sum("n_rows").alias("n_both"),
        (n_families >= min_texts).alias("independent"),
    )


def _document_frequencies(texts: DataFrame, co_occurrences: DataFrame) -> DataFrame:
    """Count the rows containing each term in ``co_occurrences``, plus bitmap false positives."""
    count_terms = partial(_count_terms, _term_filter(co_occurrences))
    partial_counts = texts.select("text").mapInArrow(count_terms, "term long, n long")
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n_term"))


def _harmless(frequencies: DataFrame, risky: Lookup) -> np.ndarray:
    """Return the sorted hashes of high-frequency terms that do not disclose any entity.

    Fewer than ``COMMON_TERMS`` terms can exceed the frequency cutoff, but they account for most
    words in any text.
    """
    total = frequencies.agg(F.sum("n_term")).first()[0] or 0
    common_terms = frequencies.where(F.col("n_term") > total / COMMON_TERMS).select(
        "term"
    )
    return np.sort(risky.attach(common_terms, "left_anti").toArrow()["term"].to_numpy())


def _term_filter(terms: DataFrame) -> Broadcast:
    """Build and broadcast a bitmap filter with the bit for every ``term`` set."""
    bits = terms.select(F.pmod("term", F.lit(FILTER_BITS)).cast("int").alias("bit"))
    bitmap_words = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, bit % 64)"))
    )
    indices, values = (column.to_numpy() for column in bitmap_words.toArrow().columns)
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[indices] = values
    return terms.sparkSession.sparkContext.broadcast(bitmap)


def _split_terms(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), SEPARATORS)


def _probe_bitmap(terms: Words, bitmap: Broadcast) -> np.ndarray:
    bits = terms.hashes.view(np.int64) & FILTER_BITS - 1
    return np.flatnonzero(bitmap.value[bits >> 6] >> (bits & 63) & 1)


def _count_terms(bitmap: Broadcast, batches: Batches) -> Batches:
    """Count the rows containing each term that passes the bitmap filter."""
    for batch in slice_batches(batches):
        terms = _split_terms(batch["text"])
        hits = _probe_bitmap(terms, bitmap)
        occurrences = pa.table(
            {"term": terms.hashes[hits].view(np.int64), "row": terms.rows[hits]}
        )
        deduplicated = occurrences.group_by(
            ["term", "row"], use_threads=False
        ).aggregate([])
        yield pa.record_batch(
            deduplicated["term"].value_counts().flatten(), ["term", "n"]
        )


def _locate_terms(bitmap: Broadcast, harmless: np.ndarray, batches: Batches) -> Batches:
    """Yield the offsets of terms that pass the bitmap filter and are not in ``harmless``."""
    for batch in slice_batches(batches):
        terms = _split_terms(batch["text"])
        hits = _probe_bitmap(terms, bitmap)
        hashes = terms.hashes[hits].view(np.int64)
        if len(
            hits := hits[
                harmless.searchsorted(hashes) == harmless.searchsorted(hashes, "right")
            ]
        ):
            starts, ends = terms.code_points()
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(terms.rows[hits]),
                    "term": terms.hashes[hits].view(np.int64),
                    "start": starts[hits],
                    "end": ends[hits],
                }
            )


def _scan(context_words: int, texts: pa.Array) -> pa.StructArray:
    """Extract each text's PII entities and the terms in their context windows.

    ``family`` is the minimum hash over a text's term bigrams, so near duplicates usually share the
    same value.
    """
    scans = [{"spans": [], "mentions": []}] * len(texts)
    if not (matches_by_row := find_patterns(texts)):
        return pa.array(scans, _SCAN)
    terms = _split_terms(texts.take(list(matches_by_row)))
    columns = (
        np.split(c, terms.firsts[1:]) for c in (terms.hashes, *terms.code_points())
    )
    for (row, entities), hashes, starts, ends in zip(matches_by_row.items(), *columns):
        contexts: dict[tuple[str, str], set[int]] = {}
        for span, identity in entities:
            start = ends.searchsorted(span.start, "right")
            end = starts.searchsorted(span.end)
            window = np.append(
                hashes[:start][::-1][:context_words], hashes[end:][:context_words]
            )
            contexts.setdefault((span.kind, identity), set()).update(
                window.view(np.int64).tolist()
            )
        scans[row] = {
            "spans": [(*span, f"[{span.kind.upper()}]") for span, _ in entities],
            "family": int(SpanHashes(hashes).grams(2).min(initial=2**64 - 1)) >> 1,
            "mentions": [
                (
                    kind,
                    xxhash.xxh3_64_intdigest(f"{kind}:{identity}".encode()) >> 1,
                    list(context_terms),
                )
                for (kind, identity), context_terms in contexts.items()
            ],
        }
    return pa.array(scans, _SCAN)


def _mask_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    masked = []
    for text, row_spans in zip(texts.to_pylist(), spans.to_pylist()):
        parts, cursor = [], 0
        for span in sorted(row_spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        masked.append("".join([*parts, text[cursor:]]) if row_spans else text)
    return pa.array(masked, pa.string())
