"""Token counts of documents under a unigram vocabulary, without tokenizing each text.

The best segmentation of a word is found by forward scores: the score of a prefix
is the best, over vocabulary pieces that end there, of the shorter prefix's score
plus the piece's log probability. Distinct words form a trie whose nodes are
prefixes, so words share the scores of what they have in common. The trie is
walked depth first, in sorted order, and only the current path is held; the count
at a word's last node is stored and summed over the documents.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.llm.arrow_text import slices

WORD_START = "▁"
SPLIT_AT = str.maketrans("\t\n\v\f\r", "     ")
CACHED_WORDS = 700_000
RESULT = "doc_id long, n_words long, n_tokens long, log_score double"
# Per vocabulary file: the pieces, and words counted so far in this Python worker.
_counted: dict[str, tuple[tuple, dict[str, int], dict[str, float]]] = {}


def zipf_pieces(model_path: str) -> tuple[dict[str, float], list[float]]:
    """Log probabilities of a sentencepiece vocabulary's pieces and of its 256 byte pieces.

    The file holds ranks, not probabilities; the piece of rank r gets a share in
    proportion to 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    size = model.get_piece_size()
    total = math.log(sum(1 / (i + 1) for i in range(size)))
    pieces, single_bytes = {}, []
    for i in range(size):
        if model.is_byte(i):
            single_bytes.append(-math.log(i + 1) - total)
        elif not (model.is_control(i) or model.is_unknown(i)):
            pieces[model.id_to_piece(i)] = -math.log(i + 1) - total
    return pieces, single_bytes


def count_words(words: Iterable[str], pieces: dict[str, float],
                single_bytes: list[float]) -> dict[str, tuple[int, float]]:
    """Tokens and log score of the best segmentation of each distinct word.

    A character that is no piece is written in byte pieces. Of equal scores the
    one with fewer tokens wins.
    """
    longest = max(map(len, pieces), default=1)
    get = pieces.get
    found, path = {}, WORD_START
    best: list[tuple[float, int]] = [(0.0, 0)]  # per prefix: score, minus its tokens

    def extend(word: str, end: int) -> None:
        top = None
        for start in range(max(0, end - longest), end):
            p = get(word[start:end])
            if p is not None:
                score, tokens = best[start]
                if top is None or (score + p, tokens - 1) > top:
                    top = score + p, tokens - 1
        if word[end - 1] not in pieces:
            own = word[end - 1].encode()
            score, tokens = best[end - 1]
            by_byte = score + sum(single_bytes[b] for b in own), tokens - len(own)
            top = by_byte if top is None else max(top, by_byte)
        best.append(top)

    extend(path, 1)
    for word in sorted(words):
        node = WORD_START + word
        shared, most = 1, min(len(node), len(path))
        while shared < most and node[shared] == path[shared]:
            shared += 1
        del best[shared + 1:]
        for end in range(shared + 1, len(node) + 1):
            extend(node, end)
        path = node
        found[word] = -best[-1][1], best[-1][0]
    return found


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Words, tokens and log score of every text. Columns: doc_id, n_words, n_tokens, log_score.

    Null and empty texts have no tokens. Each row is treated alone: repeated rows
    and other columns have no effect, and an empty table gives an empty result.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _counted:
            _counted[path] = zipf_pieces(path), {"": 0}, {"": 0.0}
        vocabulary, tokens, scores = _counted[path]
        for part in slices(batches):
            split = [(t or "").translate(SPLIT_AT).split(" ") for t in part.column("text").to_pylist()]
            new = set().union(*split).difference(tokens)
            if len(tokens) + len(new) > CACHED_WORDS:
                tokens.clear()
                scores.clear()
                tokens[""], scores[""] = 0, 0.0
                new = set().union(*split) - {""}
            for word, (n, score) in count_words(new, *vocabulary).items():
                tokens[word], scores[word] = n, score
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pa.array([len(w) - w.count("") for w in split], pa.int64()),
                 pa.array([sum(map(tokens.__getitem__, w)) for w in split], pa.int64()),
                 pa.array([math.fsum(map(scores.__getitem__, w)) for w in split], pa.float64())],
                names=["doc_id", "n_words", "n_tokens", "log_score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counts, RESULT)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
