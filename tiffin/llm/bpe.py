"""BPE encoding and decoding, with a compiled lexicon to speed up encoding.

Spark counts word frequencies across the corpus. The most frequent words and their token ids are
compiled into a minimal acyclic transducer, which every executor memory-maps. Other words fall back
to exact BPE merges, so the lexicon affects only performance, never the output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm import arrays, corpus, texts
from tiffin.llm.bpe_model import SHORT_WORD_LIMIT, BpeModel, MergeTable, WordSplitter
from tiffin.llm.texts import Words
from tiffin.llm.transducer import Transducer, compile_transducer
from tiffin.sources.files import FileSystem
from tiffin.sources.scratch import Scratch

# Each task pre-aggregates counts for about this many chunks before splitting them into words.
_COUNT_BATCH_CHUNKS = 500_000

# Hashing, looking up and merging words takes more memory per byte than other text operations.
_BLOCK_BYTES = 2 * 2**20

# Number of token ids to decode per batch.
_DECODE_BATCH_IDS = 2**19


@dataclass(frozen=True)
class Lexicon:
    """A BPE model and the `SparkFiles` name of its frequent-word transducer."""

    model: BpeModel
    file_name: str


def word_counts(documents_df: DataFrame, model: BpeModel) -> DataFrame:
    """Return the `count` of each `word` that the tokenizer finds in the corpus."""
    splitter = model.splitter

    def count_words(tables: list[pa.Table]) -> pa.RecordBatch:
        chunks = (
            pa.concat_tables(tables)
            .group_by("chunk", False)
            .aggregate([("count", "sum")])
        )
        texts.release_memory()
        all_words, offsets = splitter.split(chunks["chunk"].combine_chunks())
        words, word_indices = texts.distinct(all_words)
        counts = np.bincount(
            word_indices, np.repeat(chunks["count_sum"].to_numpy(), np.diff(offsets))
        )
        return pa.record_batch({"word": words, "count": counts.astype(np.int64)})

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = []
        for block in texts.blocks(batches, _BLOCK_BYTES):
            chunks, chunk_indices = texts.distinct(
                Words.between_blanks(block["text"]).strings()
            )
            tables.append(
                pa.table({"chunk": chunks, "count": np.bincount(chunk_indices)})
            )
            if sum(map(len, tables)) >= _COUNT_BATCH_CHUNKS:
                yield count_words(tables)
                tables = []
        if tables:
            yield count_words(tables)

    partial_counts_df = documents_df.select(corpus.sanitized_text()).mapInArrow(
        count_partition_words, "word string, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def compile_lexicon(
    documents_df: DataFrame, model: BpeModel, size: int = 65_536
) -> Lexicon:
    """Compile the corpus's `size` most frequent short words and distribute them to the executors.

    The file stays in the shared folder until the application ends, for executors that join later.
    """
    repeated_words_df = word_counts(documents_df, model).filter("count > 1")
    short_words_df = repeated_words_df.filter(
        F.octet_length("word") <= SHORT_WORD_LIMIT
    )
    words = (
        short_words_df.orderBy(F.desc("count"), "word")
        .limit(size)
        .toArrow()["word"]
        .to_pylist()
    )

    entries = {word.encode(): [] for word in words}
    id_lists = list(entries.values())
    ids, parent_indices = model.merges.apply(pa.array(words, pa.string()))
    for token_id, word_index in zip(ids.tolist(), parent_indices.tolist()):
        id_lists[word_index].append(token_id)
    entries |= {
        token.encode(): [token_id] for token, token_id in model.special_ids.items()
    }

    spark = documents_df.sparkSession
    file_name = f"lexicon-{uuid4().hex}.fst"
    path = f"{Scratch(spark).path}/{file_name}"
    fs = FileSystem(spark, path)
    fs.write(path, compile_transducer(entries))
    spark.sparkContext.addFile(fs.qualify(path))
    return Lexicon(model, file_name)


def encode(documents_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns, replacing any existing columns with those names.

    The ids match the `tokenizers` library without added special tokens, truncation or padding;
    special tokens that appear literally in the text map to their ids. Null, empty and blank texts
    produce no tokens. Only `text` is read, so null ids and duplicate rows pass through, as does an
    empty DataFrame.
    """
    encoded_df = documents_df.withColumn("token_ids", token_ids(lexicon))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def token_ids(lexicon: Lexicon) -> Column:
    """Return the token ids of the `text` column; see `encode`."""
    splitter = lexicon.model.splitter
    merges = lexicon.model.merges
    file_name = lexicon.file_name

    def create_encoder() -> Callable[[pa.Array], pa.Array]:
        transducer = Transducer(SparkFiles.get(file_name))
        return lambda block: _encode_block(block, splitter, transducer, merges)

    return corpus.apply_text_udf(create_encoder, "array<int>", _BLOCK_BYTES)


def decode(ids: Column | str, model: BpeModel) -> Column:
    """Decode a list of ids into space-separated tokens, matching the tokenizer's own decoding.

    End-of-word markers are kept. Null and unknown ids are skipped; a null list is treated as empty.
    """
    return with_decoded_text(ids, model)["decoded"]


def with_decoded_text(ids: Column | str, model: BpeModel) -> Column:
    """Return a struct of the `token_ids` and their `decoded` text.

    Spark runs directly nested UDFs in one Python worker, block by block. When `ids` is
    `token_ids(...)`, a UDF consuming this struct gets both fields without buffering a full batch.
    """
    tokens = model.tokens

    def get_list_offsets(id_lists: pa.ListArray) -> np.ndarray:
        return arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )

    def decode_block(id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(tokens))
        offsets = arrays.lengths_to_offsets(in_vocab)[get_list_offsets(id_lists)]
        decoded = pc.binary_join(
            texts.as_lists(tokens.take(flat_ids[in_vocab]), offsets), " "
        )
        return texts.as_structs(token_ids=id_lists, decoded=decoded)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, end in arrays.iter_batch_slices(
                get_list_offsets(id_lists), _DECODE_BATCH_IDS
            ):
                yield decode_block(id_lists[start:end])

    return F.arrow_udf(
        decode_batches, "struct<token_ids: array<int>, decoded: string>"
    )(ids)


def _encode_block(
    block: pa.Array, splitter: WordSplitter, transducer: Transducer, merges: MergeTable
) -> pa.ListArray:
    """Encode each distinct word once, then concatenate the ids per chunk and per document."""
    spans = Words.between_blanks(block)
    chunks, chunk_indices = texts.distinct(spans.strings())
    all_words, word_offsets = splitter.split(chunks)
    words, word_indices = texts.distinct(all_words)

    lexicon_ids, lexicon_parents = transducer.translate(*texts.as_bytes(words))
    unmatched_indices = np.flatnonzero(
        np.bincount(lexicon_parents, minlength=len(words)) == 0
    )
    merged_ids, merged_parents = merges.apply(words.take(unmatched_indices))
    parent_indices = np.concatenate(
        [lexicon_parents, unmatched_indices[merged_parents]]
    )
    ids = np.concatenate([lexicon_ids, merged_ids])[
        np.argsort(parent_indices, kind="stable")
    ]
    offsets = arrays.lengths_to_offsets(
        np.bincount(parent_indices, minlength=len(words))
    )

    ids_by_word = texts.as_lists(ids.astype(np.int32), offsets)
    ids_by_chunk = _concatenate_lists(ids_by_word.take(word_indices), word_offsets)
    return _concatenate_lists(ids_by_chunk.take(chunk_indices), spans.offsets)


def _concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return texts.as_lists(lists.values, lists.offsets.to_numpy()[offsets])
