"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary made of sample text. A document is assigned the
language whose dictionary compresses it best, and is rejected if the runner-up is too close. Only
lowercased words are compressed, since case and punctuation say little about language.
Long texts are compressed in chunks, because they would otherwise act as their own dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import arrays, corpus, texts
from tiffin.llm.texts import Words

UNDETERMINED = "und"

_PIECE_BYTES = 4096

# Documents sampled per excerpt, so that enough remain despite duplicates and short texts.
_OVERSAMPLING_FACTOR = 3

# Zstandard stores a short text uncompressed, at the same size for every dictionary, unless
# compression saves space. Appending this padding ensures that it always does.
_PADDING = b" " * 64

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, margin: double, score: double, rejected: boolean>"
)


def learn_dictionaries(
    labelled_df: DataFrame,
    max_excerpts: int = 400,
    excerpt_length: int = 320,
    max_languages: int = 300,
) -> dict[str, bytes]:
    """Build a dictionary for each non-null `lang` from a bounded sample of its documents.

    Samples at most `max_excerpts` documents per language by hash and takes `excerpt_length`
    characters from the middle of each. Documents too short for the excerpt to avoid the header and
    footer are used last, and excerpts without letters are skipped. Raises ValueError if there are
    more than `max_languages` languages.
    """
    df = labelled_df.select("doc_id", "text", F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    lang_counts = df.groupBy("lang").count().take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    if not lang_counts:
        return {}

    # Stratified sampling runs map-side, so no language's full data has to be shuffled or collected.
    fractions = (
        F.lit(v)
        for lang, count in lang_counts
        for v in (lang, _OVERSAMPLING_FACTOR * max_excerpts / count)
    )
    text = corpus.sanitized_text()
    start = F.greatest((F.length(text) - excerpt_length) / 2, F.lit(0)).cast("int") + 1
    sampled_df = (
        df.withColumn("draw", F.xxhash64("doc_id", "text") / 2.0**64 + 0.5)
        .filter(F.col("draw") <= F.create_map(*fractions)[F.col("lang")])
        .withColumn("excerpt", F.substring(text, start, excerpt_length))
        .filter(F.col("excerpt").rlike(r"\p{L}"))
        .select("lang", (start <= excerpt_length).alias("is_short"), "draw", "excerpt")
        .distinct()
    )
    dictionaries = {}
    for language, sample in groupby(sorted(sampled_df.collect()), lambda row: row.lang):
        excerpts = list(dict.fromkeys(row.excerpt for row in sample))[:max_excerpts]
        dictionaries[language] = "".join(
            _normalize_texts(pa.array(excerpts)).to_pylist()
        ).encode()
    return dictionaries


def identify_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add or replace the columns `lang_pred`, `margin`, `score` and `rejected`.

    `margin` is the fraction by which the best compressed size is below the second best, or 1 if
    there is only one language. A document is `rejected` if its margin is below `min_margin`, which
    corresponds to a `score` of 0.5. Ties are broken alphabetically by language.

    Texts that are null or have no letters are labelled `und`, scored 0 and rejected, as are all
    texts if there are no dictionaries. Only `text` is read, so null ids, duplicate rows and empty
    input all pass through.
    """
    if min_margin <= 0:
        raise ValueError("The smallest accepted margin must be positive.")
    languages = sorted(dictionaries)
    dict_contents = [dictionaries[language] for language in languages]

    def create_classifier() -> Callable[[pa.Array], pa.Array]:
        compressors = [_create_compressor(content) for content in dict_contents]
        labels = np.array(languages or [UNDETERMINED], object)

        def classify(block: pa.Array) -> pa.Array:
            best = np.zeros(len(block), int)
            margin = np.full(len(block), float(len(languages)))
            if len(languages) > 1:
                sizes = _compute_compressed_sizes(_normalize_texts(block), compressors)
                smallest, runner_up = np.sort(sizes, axis=0)[:2]
                best = sizes.argmin(axis=0)
                margin = (runner_up - smallest) / runner_up
            has_letter = texts.to_numpy_mask(pc.match_substring_regex(block, r"\p{L}"))
            margin *= has_letter
            return texts.as_structs(
                lang_pred=pa.array(
                    np.where(has_letter, labels[best], UNDETERMINED), pa.string()
                ),
                margin=margin,
                score=margin / (margin + min_margin),
                rejected=margin < min_margin,
            )

        return classify

    return corpus.expand_struct(
        documents, corpus.apply_text_udf(create_classifier, _PREDICTION_SCHEMA)
    )


def drop_unidentified(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Drop the documents rejected by `identify_language`, preserving the input columns."""
    df = documents.select("text", F.struct("*").alias("row"))
    return (
        identify_language(df, dictionaries, min_margin)
        .filter("NOT rejected")
        .select("row.*")
    )


def _normalize_texts(block: pa.Array) -> pa.Array:
    """Normalize each text to its lowercase words, each preceded by a space."""
    words = Words.alphanumeric(pc.utf8_lower(block))
    joined = pc.binary_join(texts.as_lists(words.strings(), words.offsets), " ")
    return pc.binary_join_element_wise("", joined, " ")


def _create_compressor(dict_content: bytes) -> zstandard.ZstdCompressor:
    """Create a minimal-header compressor that searches the whole dictionary for short matches."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compute_compressed_sizes(
    block: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size of each text, with one row per compressor.

    Each size is summed over evenly sized chunks of the text and is at least 1.
    """
    data, offsets = texts.as_bytes(block)
    lengths = np.diff(offsets)
    chunk_counts = -(-lengths // _PIECE_BYTES)
    chunk_offsets = arrays.lengths_to_offsets(chunk_counts)
    row_idx = arrays.offsets_to_parent_indices(chunk_offsets)
    ends = (
        offsets[row_idx]
        + arrays.concat_ranges(1, chunk_counts)
        * lengths[row_idx]
        // chunk_counts[row_idx]
    )
    chunks = [chunk.tobytes() + _PADDING for chunk in np.split(data, ends)[:-1]]

    def compute_sizes(compressor: zstandard.ZstdCompressor) -> np.ndarray:
        sizes = np.array([len(compressor.compress(chunk)) for chunk in chunks])
        return arrays.totals(sizes - len(compressor.compress(_PADDING)), chunk_offsets)

    return np.maximum([compute_sizes(compressor) for compressor in compressors], 1)
