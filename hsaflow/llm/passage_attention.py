"""Document quality from passages: attention-based multiple-instance learning.

A document is a bag of passages of 64 words, of which only the whole carries a
label. Every passage is encoded by the shape of its words and by hashed byte
triplets. A gated attention layer learns which passages tell most about the
label; the document's score is that of the attention-weighted mean of its
passages. The network is small and is fitted on a bounded sample of labelled
documents, of long ones on passages spread evenly over the text; every document
is scored whole.

Results for odd input: null, empty and blank texts count as one passage of
zeros and get a score as well; exact repeats of a row are scored alike; without
labelled rows every score is 0.5; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hsaflow.llm.labelled import sigmoid, training_documents
from hsaflow.llm.text_arrays import chunks, column, hash_spans, mix, words

PASSAGE_WORDS = 64
TRIPLETS = 64
SHAPES = 9
TRAINING_ROWS = 4_000
TRAINING_PASSAGES = 64  # of one training document
HIDDEN, GATES = 24, 12


def _classes() -> np.ndarray:
    """Byte classes counted in a passage: capitals, digits, punctuation, bytes beyond ASCII."""
    byte = np.arange(256)
    capital, digit = (byte >= 65) & (byte <= 90), (byte >= 48) & (byte <= 57)
    letter = capital | ((byte >= 97) & (byte <= 122))
    return np.stack([capital, digit, (byte > 32) & (byte < 127) & ~letter & ~digit, byte > 127]).astype(np.int64)


CLASSES = _classes()


def encode_passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One vector per passage of some texts, and the first passage of each text; every text has at least one."""
    starts, ends, word_bounds = words(data, bounds)
    number = np.maximum(1, -(-np.diff(word_bounds) // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(number)])
    text = np.repeat(np.arange(len(number)), number)
    from_word = word_bounds[text] + (np.arange(first[-1]) - first[text]) * PASSAGE_WORDS
    to_word = np.minimum(from_word + PASSAGE_WORDS, word_bounds[text + 1])
    features = np.zeros((first[-1], SHAPES + TRIPLETS), np.float32)
    full = np.flatnonzero(to_word > from_word)
    if not len(full):
        return features, first[:-1]
    a, b = starts[from_word[full]], ends[to_word[full] - 1]
    size, count = (b - a).astype(np.float32), (to_word - from_word)[full].astype(np.float32)
    for place, chosen in enumerate(CLASSES):
        total = np.concatenate([[0], np.cumsum(chosen[data])])
        features[full, place] = (total[b] - total[a]) / size
    hashes = hash_spans(data, starts, ends)
    passage = np.repeat(full, (to_word - from_word)[full])
    keys = mix(hashes + passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    again = passage[order][1:][keys[order][1:] == keys[order][:-1]]
    stays = passage[1:][(hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])]
    doubled = np.concatenate([[0, 0], np.cumsum(data[1:] == data[:-1])])
    features[:, 4] = np.bincount(again, minlength=len(features))
    features[:, 5] = np.bincount(stays, minlength=len(features))
    features[full, 4] /= count
    features[full, 5] /= count
    features[full, 6] = (doubled[b] - doubled[a]) / size
    features[full, 7] = np.log1p(count) / 4
    features[full, 8] = size / count / 16
    values = data.astype(np.uint32)
    triplet = ((values[:-2] * np.uint32(0x9E3779B1) ^ values[1:-1]) * np.uint32(0x85EBCA77) ^ values[2:]) * np.uint32(0xC2B2AE3D)
    owner = np.searchsorted(a, np.arange(len(triplet)), "right") - 1
    inside = (owner >= 0) & (np.arange(len(triplet)) + 2 < b[np.maximum(owner, 0)])
    table = np.bincount(owner[inside] * TRIPLETS + (triplet[inside] >> np.uint32(26)), minlength=len(full) * TRIPLETS)
    features[full, SHAPES:] = table.reshape(-1, TRIPLETS) / size[:, None] * 8
    return features, first[:-1]


def _forward(net: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
    hidden = np.tanh(x @ net["w"] + net["b"])
    content, gate = np.tanh(hidden @ net["content"]), sigmoid(hidden @ net["gate"])
    energy = (content * gate) @ net["attend"]
    energy = np.exp(energy - np.maximum.reduceat(energy, first)[text])
    weight = energy / np.add.reduceat(energy, first)[text]
    pooled = np.add.reduceat(hidden * weight[:, None], first)
    return {"hidden": hidden, "content": content, "gate": gate, "weight": weight, "pooled": pooled,
            "score": pooled @ net["out"] + net["bias"][0]}


def _gradients(net: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, text: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean log loss in every parameter."""
    f = _forward(net, x, first, text)
    error = (sigmoid(f["score"]) - label) / len(label)
    to_pooled = error[:, None] * net["out"]
    to_weight = (f["hidden"] * to_pooled[text]).sum(1)
    to_energy = f["weight"] * (to_weight - np.add.reduceat(f["weight"] * to_weight, first)[text])
    both = to_energy[:, None] * net["attend"]
    to_content = both * f["gate"] * (1 - f["content"] ** 2)
    to_gate = both * f["content"] * f["gate"] * (1 - f["gate"])
    to_hidden = f["weight"][:, None] * to_pooled[text] + to_content @ net["content"].T + to_gate @ net["gate"].T
    inner = to_hidden * (1 - f["hidden"] ** 2)
    return {"w": x.T @ inner, "b": inner.sum(0), "content": f["hidden"].T @ to_content, "gate": f["hidden"].T @ to_gate,
            "attend": (f["content"] * f["gate"]).T @ to_energy, "out": f["pooled"].T @ error, "bias": error.sum(keepdims=True)}


def fit_network(x: np.ndarray, first: np.ndarray, label: np.ndarray, passes: int = 40, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit the network to bags of passages (`first`: where each bag starts) by Adam steps over batches of bags."""
    draw = np.random.default_rng(seed)
    shapes = {"w": (x.shape[1], HIDDEN), "b": (HIDDEN,), "content": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,),
              "out": (HIDDEN,), "bias": (1,)}
    net = {k: (draw.normal(0, shape[0] ** -0.5, shape) if k not in ("b", "bias") else np.zeros(shape)).astype(np.float32)
           for k, shape in shapes.items()}
    if len(set(label.tolist())) < 2:
        return {k: np.zeros_like(v) for k, v in net.items()}
    spread = x.std(0) + 0.02
    centre, x = x.mean(0), (x - x.mean(0)) / spread
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    ends, step = np.append(first[1:], len(x)), 0
    for _ in range(passes):
        order = draw.permutation(len(label))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            sizes = (ends - first)[batch]
            text = np.repeat(np.arange(len(batch)), sizes)
            begin = np.cumsum(sizes) - sizes
            rows = np.arange(len(text)) - begin[text] + first[batch][text]
            step += 1
            for k, slope in _gradients(net, x[rows], begin, text, label[batch]).items():
                slope = slope + 1e-4 * net[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope ** 2
                net[k] = net[k] - 3e-3 * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    # Fold the scaling of the features into the first layer.
    return net | {"w": net["w"] / spread[:, None], "b": net["b"] - (centre / spread) @ net["w"]}


def spread_passages(bag: np.ndarray, passages: int) -> np.ndarray:
    """At most so many passages of a document, evenly spread from the first to the last."""
    return bag if len(bag) <= passages else bag[np.linspace(0, len(bag) - 1, passages).astype(np.int64)]


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, passages: int = TRAINING_PASSAGES) -> dict[str, np.ndarray]:
    """Fit on at most `rows` labelled documents (``quality`` 1: good), never held-out ones, and `passages` passages of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in chunks(column(batch, "text")):
                features, begin = encode_passages(data, bounds)
                bags = [spread_passages(bag, passages).tobytes() for bag in np.split(features, begin[1:])]
                yield pa.record_batch([column(batch, "label").slice(first, last - first), pa.array(bags, pa.binary())], names=["label", "bag"])
    sample = (training_documents(documents, labels, "quality", rows).orderBy("doc_id", F.xxhash64("text"))
              .select("text", "label").mapInArrow(run, "label int, bag binary").toArrow())
    bags = [np.frombuffer(bag.as_py(), np.float32).reshape(-1, SHAPES + TRIPLETS) for bag in sample["bag"]]
    first = np.cumsum([0, *map(len, bags)])[:-1]
    together = np.concatenate(bags) if bags else np.zeros((0, SHAPES + TRIPLETS), np.float32)
    return fit_network(together, first, sample["label"].to_numpy().astype(np.float32))


def score_documents(documents: DataFrame, net: dict[str, np.ndarray]) -> DataFrame:
    """Per document: the input row (``document``) and its ``score``, the probability that it is good."""
    frame = documents.select(F.struct("*").alias("document"))
    schema = T.StructType([*frame.schema.fields, T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = column(batch, "document")
            for first, last, data, bounds in chunks(pc.struct_field(rows, "text")):
                features, begin = encode_passages(data, bounds)
                text = np.repeat(np.arange(last - first), np.diff(np.append(begin, len(features))))
                score = sigmoid(_forward(net, features, begin, text)["score"].astype(np.float64))
                yield pa.record_batch([rows.slice(first, last - first), pa.array(score)], names=schema.names)
    return frame.mapInArrow(run, schema)
