"""Near-duplicate document detection with SimHash."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabinpulse.llm.components import connected_components
from cabinpulse.llm.documents import with_document_key, restore_columns
from cabinpulse.llm.hamming_trie import find_near_duplicate_edges
from cabinpulse.llm.words import LOWER_CASE, Words, split_batches
from cabinpulse.operators.joins import salted_join
from cabinpulse.scratch import staged, staging
from cabinpulse.session import ship_package
from cabinpulse.sizing import broadcast_if_small

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per document with its ``doc_id``, 64-bit ``fingerprint`` and group ``component_id``.

    Shingles are n-grams of ``shingle_words`` words with A-Z lowercased, including duplicates; a shorter
    text is a single shingle. A fingerprint bit is set if it is set in the XXH64 of more than half of the
    shingles, so ties give 0. Fingerprints within Hamming distance ``max_distance`` are connected, and
    ``component_id`` is the minimum ``doc_id`` in the connected component.

    Null and blank texts have fingerprint 0 and are grouped like any other. Duplicate rows each produce an
    output row. ``component_id`` is null only if every id in the group is null. Other columns are ignored,
    texts are not truncated, and empty input returns an empty result.
    """
    groups = _group_near_duplicates(
        with_document_key(docs.select("doc_id", "text")), shingle_words, max_distance
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the earliest document in each group from ``near_duplicate_groups``, preserving all columns."""
    keyed_docs = with_document_key(docs)
    duplicates = _group_near_duplicates(keyed_docs, shingle_words, max_distance).filter(
        "key != root"
    )
    return restore_columns(
        keyed_docs.join(broadcast_if_small(duplicates.select("key")), "key", "anti"),
        docs,
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words = Words.of(texts, LOWER_CASE)
    text_index, position, n_remaining = words.places()
    starts = np.flatnonzero((n_remaining >= shingle_words) | (position == 0))
    shingles = words.windows(starts, np.minimum(n_remaining[starts], shingle_words))
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles], "<u8"
    )
    shingle_text_index = text_index[starts]
    # Counting byte values first takes 8 passes over the hashes instead of 64.
    bit_counts = [
        np.bincount(
            256 * shingle_text_index + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(shingle_text_index, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _with_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        fingerprints = pa.array(compute_fingerprints(batch["text"], shingle_words))
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)


def _group_near_duplicates(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Fingerprint and group keyed documents. ``root`` is the minimum key in each group."""
    ship_package(keyed_docs.sparkSession)
    texts = keyed_docs.select("key", col("doc_id").cast("long"), "text")
    add_fingerprints = partial(_with_fingerprints, shingle_words=shingle_words)
    with staging(keyed_docs.sparkSession) as stage:
        fingerprints = stage(
            texts.mapInArrow(
                add_fingerprints, "key long, doc_id long, fingerprint long"
            )
        )
        # Deduplicate fingerprints so that each is one graph node, no matter how many documents share it.
        nodes = stage(
            fingerprints.groupBy("fingerprint").agg(
                F.min("key").alias("node"), F.min("doc_id").alias("own_id")
            )
        )
        roots = connected_components(
            find_near_duplicate_edges(nodes, max_distance, stage), stage
        )
        root_ids = nodes.selectExpr("node AS root", "own_id AS root_id")
        labels = nodes.join(
            salted_join(roots, root_ids, ["root"], "node"), "node", "left"
        ).selectExpr(
            "fingerprint",
            "coalesce(root, node) AS root",
            "coalesce(root_id, own_id) AS component_id",
        )
        return staged(salted_join(fingerprints, labels, ["fingerprint"], "key"))
