"""Text quality from a convolutional network over raw bytes.

Filters look at five bytes each. Their largest responses within a chunk
describe the chunk; chunks overlap by half and cover the whole text. A small
hidden layer reads each chunk, so that it can also tell what a chunk lacks,
such as any variety. The largest and the mean hidden values over all chunks
give one probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import keyed_text, map_columns
from tillroll.llm.training import held_out, training_texts

WIDTH = 5
FILTERS = 24
HIDDEN = 12
HALF_CHUNK = 256
# Labelled documents to learn from for each of the two labels, and chunks drawn from each per pass.
TRAINING_ROWS = 3_000
CHUNKS_DRAWN = 4
PASSES = 12


class ByteNetwork:
    """Weights and the forward pass. `table[j][b]` is what byte b adds at place j of a filter."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.standard_normal(shape).astype(np.float32)
        self.weights = {
            "table": 0.3 * normal(WIDTH, 256, FILTERS),
            "hidden": normal(FILTERS, HIDDEN) / FILTERS**0.5,
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "out": 0.1 * normal(2 * HIDDEN),
            "out_bias": np.zeros(1, np.float32),
        }

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at each byte but the last four."""
        n = len(data) - WIDTH + 1
        total = self.weights["table"][0].take(data[:n], axis=0)
        for j in range(1, WIDTH):
            total += self.weights["table"][j].take(data[j : n + j], axis=0)
        return total

    def half_chunk_peaks(self, data: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Largest responses in each half chunk. `last` marks the halves that end a text.

        Places 0-1 and 2-3 of a filter are looked up as pairs of bytes, in
        blocks that stay in the processor's cache.
        """
        table = self.weights["table"]
        front = (table[0][:, None] + table[1]).reshape(-1, FILTERS)
        back = (table[2][:, None] + table[3]).reshape(-1, FILTERS)
        pair = data[:-1].astype(np.intp) * 256 + data[1:]
        peaks = np.empty((len(last), FILTERS), dtype=np.float32)
        for at in range(0, len(last), 16):
            start, n = at * HALF_CHUNK, min(16, len(last) - at) * HALF_CHUNK
            total = front.take(pair[start : start + n], axis=0)
            total += back.take(pair[start + 2 : start + 2 + n], axis=0)
            total += table[4].take(data[start + 4 : start + 4 + n], axis=0)
            total = total.reshape(-1, HALF_CHUNK, FILTERS)
            # These windows would reach into the next text; they hold padding only.
            total[last[at : at + 16], 1 - WIDTH :] = -np.inf
            peaks[at : at + 16] = total.max(axis=1)
        return peaks

    def score(self, texts: list[bytes]) -> list[float]:
        """Probability of good quality for each text, read to its end."""
        halves = np.array([(len(text) + WIDTH - 2) // HALF_CHUNK + 1 for text in texts])
        padded = b"".join(text.ljust(n * HALF_CHUNK, b"\0") for text, n in zip(texts, halves.tolist()))
        data = np.frombuffer(padded + bytes(WIDTH), dtype=np.uint8)
        first = np.cumsum(halves) - halves
        last = np.zeros(halves.sum(), dtype=bool)
        last[first + halves - 1] = True
        peaks = self.half_chunk_peaks(data, last)
        following = np.where(last, np.arange(len(last)), np.arange(len(last)) + 1)
        chunks = np.maximum(np.maximum(peaks, peaks[following]), 0)
        hidden = np.maximum(chunks @ self.weights["hidden"] + self.weights["hidden_bias"], 0)
        most = np.maximum.reduceat(hidden, first, axis=0)
        mean = np.add.reduceat(hidden, first, axis=0) / halves[:, None]
        logit = np.hstack([most, mean]) @ self.weights["out"] + self.weights["out_bias"]
        return (1 / (1 + np.exp(-logit.astype(float)))).tolist()

    def gradients(self, chunks: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss. chunks: (documents, chunks, bytes)."""
        w, (docs, per_doc, size) = self.weights, chunks.shape
        flat = chunks.reshape(-1, size)
        found = np.stack([self.responses(row) for row in flat])
        peak = found.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(found, peak[:, None], axis=1)[:, 0], 0)
        before = pooled @ w["hidden"] + w["hidden_bias"]
        hidden = np.maximum(before, 0).reshape(docs, per_doc, HIDDEN)
        top = hidden.argmax(axis=1)
        most = np.take_along_axis(hidden, top[:, None], axis=1)[:, 0]
        features = np.hstack([most, hidden.mean(axis=1)])
        error = 1 / (1 + np.exp(-(features @ w["out"] + w["out_bias"]))) - label
        error = (error / docs).astype(np.float32)
        back = error[:, None] * w["out"]
        to_hidden = np.repeat(back[:, None, HIDDEN:] / per_doc, per_doc, axis=1)
        at = np.arange(docs)[:, None], top, np.arange(HIDDEN)[None]
        to_hidden[at] += back[:, :HIDDEN]
        to_hidden = to_hidden.reshape(-1, HIDDEN) * (before > 0)
        to_pooled = (to_hidden @ w["hidden"].T) * (pooled > 0)
        to_table = np.zeros_like(w["table"])
        column = np.arange(FILTERS)
        for j in range(WIDTH):
            seen = np.take_along_axis(flat, peak + j, axis=1)
            np.add.at(to_table[j], (seen, column[None]), to_pooled)
        return {
            "table": to_table, "hidden": pooled.T @ to_hidden, "hidden_bias": to_hidden.sum(axis=0),
            "out": features.T @ error, "out_bias": error.sum(keepdims=True),
        }


def train_network(examples: list[tuple[str, int]], passes: int = PASSES) -> ByteNetwork:
    """Fit by Adam on chunks drawn anew in each pass. Without examples the weights stay random."""
    network, rng = ByteNetwork(), np.random.default_rng(1)
    size = 2 * HALF_CHUNK + WIDTH - 1
    data = [np.frombuffer(text.encode() + bytes(size), dtype=np.uint8) for text, _ in examples]
    label = np.array([y for _, y in examples], dtype=np.float32)
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step = 0
    for done in range(passes):
        order = rng.permutation(len(data))
        for at in range(0, len(order), 32):
            batch = order[at : at + 32]
            chunks = np.empty((len(batch), CHUNKS_DRAWN, size), dtype=np.uint8)
            for i, k in enumerate(batch):
                last = max(1, len(data[k]) - 2 * size + 1)
                for c, start in enumerate(rng.integers(0, last, CHUNKS_DRAWN)):
                    chunks[i, c] = data[k][start : start + size]
            step += 1
            rate = 0.01 * (1 - 0.9 * done / passes)
            for k, g in network.gradients(chunks, label[batch]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                fair = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                network.weights[k] -= (rate * fair).astype(np.float32)
    return network


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Probability of good quality for every document, NULL texts read as empty.

    The network learns from at most `training_rows` good and as many bad
    documents, none of them held out. Only the text enters a score.
    """
    examples, weights = training_texts(docs, labels, "quality", training_rows)
    network = train_network(examples)
    network.weights["out_bias"] += np.float32(weights.get(1, 0.0) - weights.get(0, 0.0))

    def start():
        def work(doc_id, text):
            scores, part, size = [], [], 0
            for value in text:
                part.append(value.as_py().encode())
                size += len(part[-1])
                if size > 500_000:
                    scores += network.score(part)
                    part, size = [], 0
            return {"doc_id": doc_id, "score": scores + (network.score(part) if part else [])}

        return work

    scored = map_columns(keyed_text(docs), "doc_id bigint, score double", start)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
