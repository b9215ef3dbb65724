"""Replace personal data and credentials with keyed, format-preserving surrogates.

Mentions are detected in one pass and deduplicated into the corpus's distinct entities. Candidate surrogates are
generated per entity, and only entities whose candidates collide are retried. The result is joined back to the texts.
"""

from collections.abc import Collection, Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, min_by, sort_array, struct

from milepost.llm.entities import (
    ENTITY_KINDS,
    NAME_PREFILTER,
    STRUCTURED_PREFILTER,
    Mention,
    find_mentions,
)
from milepost.llm.frames import (
    DOC_KEY,
    Columns,
    annotate,
    apply_arrow_udf,
    hint_shuffle_hash,
    flat_map_chunks,
    with_doc_key,
    settle,
    valid_utf8_text,
)
from milepost.llm.stand_ins import apply_mention_format, generate_surrogate
from milepost.operators.joins import null_safe_join

_MENTION_SCHEMA = "doc_order long, doc_hash long, start int, stop int, kind string, value string, trait string"
_RESULT_SCHEMA = (
    "text string, replacements array<struct<kind: string, start: int, stop: int>>"
)


def replace_personal_data(
    docs: DataFrame, secret: str | bytes, kinds: Collection[str] = ENTITY_KINDS
) -> DataFrame:
    """Pseudonymize `text` and add `replacements`: each surrogate's kind and half-open character span in the new text.

    `kinds` selects from e-mail addresses, phone, card, account and identity numbers, IP and hardware addresses,
    credentials, and names that follow a title or begin with a common given name. A surrogate preserves the kind, the
    script, a name's gender and the format. It only gets longer when the format has almost no unused values left.

    Cards and IBANs get valid check digits. A 16-digit number that is not a valid card may be an account or a mistyped
    card, so it is also replaced, never by a valid card. Other long numbers, such as ISBNs and timestamps, are kept.

    Across `docs`, all mentions of an entity get the same surrogate, different entities of a kind get different ones,
    and no surrogate equals a detected original of its kind. The result is deterministic for a given `secret` and
    corpus; an entity gets the same surrogate in another corpus unless it collides there. Texts without a mention,
    including null and empty ones, are unchanged. Intermediate tables in the shared folder contain the original values
    while the job runs.

    See `milepost.llm` for the handling of very long texts, duplicate rows, null ids, empty tables and name collisions.
    """
    if not secret:
        raise ValueError("a secret is needed")
    if unknown := set(kinds) - ENTITY_KINDS:
        raise ValueError(
            f"unknown kinds {sorted(unknown)}; there are {sorted(ENTITY_KINDS)}"
        )
    detect = partial(_detect_mentions, kinds=frozenset(kinds))
    mentions = settle(
        flat_map_chunks(
            with_doc_key(docs).select(*DOC_KEY, valid_utf8_text()),
            detect,
            _MENTION_SCHEMA,
        )
    )
    entities = settle(
        mentions.groupBy("kind", "value").agg(F.min("trait").alias("trait"))
    )
    surrogates = _assign_surrogates(
        entities, secret.encode() if isinstance(secret, str) else secret
    )
    edits = settle(
        null_safe_join(mentions, surrogates, ["kind", "value"], "inner")
        .groupBy(DOC_KEY)
        .agg(
            sort_array(collect_set(struct("start", "stop", "kind", "surrogate"))).alias(
                "edits"
            )
        )
    )
    return annotate(
        docs,
        _replace_mentions,
        _RESULT_SCHEMA,
        findings=hint_shuffle_hash(edits),
        inputs=["edits"],
    )


def _detect_mentions(
    chunks: Iterator[pa.RecordBatch], kinds: frozenset[str]
) -> Iterator[Columns]:
    for chunk in chunks:
        prefilter_masks = [
            pc.match_substring_regex(chunk["text"], regex).to_pylist()
            for regex in (STRUCTURED_PREFILTER, NAME_PREFILTER)
        ]
        rows = [
            (doc_order.as_py(), doc_hash.as_py(), *mention)
            for doc_order, doc_hash, text, check_patterns, check_names in zip(
                *chunk.columns, *prefilter_masks
            )
            if check_patterns or check_names
            for mention in find_mentions(
                text.as_py(), patterns=check_patterns, names=check_names
            )
            if mention.kind in kinds
        ]
        if rows:
            yield dict(zip((*DOC_KEY, *Mention._fields), zip(*rows)))


def _assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Assign a `surrogate` to each `kind` and `value`. Each collision retry triples the candidates, up to 27."""
    pending = entities
    assignments = []
    first_attempt = 0
    reserved = entities.selectExpr("kind", "value AS surrogate")
    for round_number in count():
        attempts = range(
            first_attempt, first_attempt + min(3 ** (round_number + 1), 27)
        )
        candidates = _generate_surrogate_candidates(pending, secret, attempts)
        # Reserved values get attempt -1, so they take precedence over every candidate.
        candidates_and_reserved = candidates.unionByName(
            reserved.selectExpr("*", "-1 AS attempt", "'' AS value")
        )
        assigned = settle(
            candidates_and_reserved.groupBy("kind", "surrogate")
            .agg(F.min(struct("attempt", "value")).alias("claim"))
            .filter("claim.attempt >= 0")
            .groupBy("kind", col("claim.value").alias("value"))
            .agg(min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assignments.append(assigned)
        if assigned.count() == pending.count():
            return reduce(DataFrame.union, assignments)
        pending = settle(pending.join(assigned, ["kind", "value"], "left_anti"))
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        first_attempt = attempts.stop


def _generate_surrogate_candidates(
    entities: DataFrame, secret: bytes, attempts: range
) -> DataFrame:
    def generate_batch(chunk: pa.RecordBatch) -> Columns:
        rows = zip(*chunk.to_pydict().values())
        return {
            "proposals": [
                [generate_surrogate(secret, *entity, attempt) for attempt in attempts]
                for entity in rows
            ]
        }

    candidates = entities.withColumn(
        "made",
        apply_arrow_udf(
            generate_batch, "proposals array<string>", "kind", "value", "trait"
        ),
    )
    return candidates.selectExpr(
        "kind", "value", "posexplode(made.proposals) AS (attempt, surrogate)"
    )


def _replace_mentions(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    replacements = [[] for _ in range(chunk.num_rows)]
    for row_index, edits in enumerate(chunk["edits"].to_pylist()):
        if edits:
            text = texts[row_index]
            parts = []
            cursor = 0
            offset = 0
            for start, stop, kind, surrogate in map(dict.values, edits):
                formatted = apply_mention_format(kind, surrogate, text[start:stop])
                parts += [text[cursor:start], formatted]
                replacements[row_index].append(
                    (kind, start + offset, start + offset + len(formatted))
                )
                cursor = stop
                offset = offset + len(formatted) - (stop - start)
            texts[row_index] = "".join([*parts, text[cursor:]])
    return {"text": texts, "replacements": replacements}
