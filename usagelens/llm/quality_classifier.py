"""Quality scores from compression.

A text that compresses better with a dictionary of good texts than with one of
bad texts reads like the good ones. The difference of both sizes, relative to
the larger, and how far the text compresses at all are calibrated to a
probability on documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from usagelens.llm.labelled import labelled_sample
from usagelens.llm.logistic import fit_logistic, sigmoid
from usagelens.llm.textbytes import text_bytes, text_chunks

#: Labelled documents of each class that are learnt from, at most.
PER_CLASS = 1500
DICT_BYTES = 192 << 10
#: Texts are compressed in pieces, so that a long text's own past does not outweigh the dictionary.
PIECE = 1024
LEVEL = 3


def build_dictionary(texts: list[bytes], size: int = DICT_BYTES) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on all pieces of the texts.

    Texts too short to train on become the dictionary themselves.
    """
    pieces = [t[i : i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    try:
        words = zstandard.train_dictionary(size, pieces, level=LEVEL)
    except zstandard.ZstdError:
        content = b"\n".join(pieces)[-size:].rjust(8, b"\n")
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return words


class CompressionScorer:
    """Compressed sizes of texts under two dictionaries."""

    def __init__(self, good: zstandard.ZstdCompressionDict, bad: zstandard.ZstdCompressionDict):
        self.sides = []
        for words in (good, bad):
            words.precompute_compress(level=LEVEL)
            self.sides.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))

    def measures(self, texts: list[bytes]) -> np.ndarray:
        """Per text the difference of its two sizes over the larger, and the smaller over its length."""
        out = np.zeros((len(texts), 2))
        for k, text in enumerate(texts):
            if text:
                pieces = [text[i : i + PIECE] for i in range(0, len(text), PIECE)]
                good, bad = (sum(len(side.compress(p)) for p in pieces) for side in self.sides)
                out[k] = (bad - good) / max(bad, good), min(bad, good) / len(text)
        return out


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, keep: list[Column], per_class: int = PER_CLASS) -> DataFrame:
    """``keep`` (columns of ``docs``) and ``score``, the probability that a text is good.

    ``labels`` has ``doc_id`` and ``quality``; ``learn`` chooses the rows to
    learn from. The score depends on ``text`` alone. Null texts count as
    empty, and all empty texts get one score. Without labels of both kinds
    every score is the share of good labels.
    """
    sample, share = labelled_sample(docs, labels, "quality", learn, per_class)
    rows = [((r.text or "").encode(), r.label) for r in sample.collect()]
    dictionaries = [build_dictionary([t for t, y in rows[::2] if y == side]) for side in (1, 0)]
    unseen = rows[1::2]
    contents = [(d.as_bytes(), zstandard.DICT_TYPE_AUTO) for d in dictionaries]
    x = CompressionScorer(*dictionaries).measures([t for t, _ in unseen])
    weights = fit_logistic(x, np.array([y for _, y in unseen]), share)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = CompressionScorer(*[zstandard.ZstdCompressionDict(c, dict_type=kind) for c, kind in contents])
        for batch in text_chunks(batches):
            x = scorer.measures(text_bytes(batch["text"]))
            values = sigmoid(np.column_stack([x, np.ones(len(x))]) @ weights)
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(values)], [*kept.schema.names, "score"])

    source = docs.select(*keep, "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "text")
    return source.mapInArrow(score, f"{fields}, score double")
