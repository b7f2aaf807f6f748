"""A small causal self-attention language model, with its gradients, in numpy.

One block of masked attention and a feed-forward layer maps each position of a window to a hidden
state. The next token is then predicted by a hierarchical softmax over a Huffman tree (Morin and
Bengio, 2005), which gives exactly normalised probabilities for a few inner products per token.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    run_bounds,
    run_start_mask,
    stable_argsort,
)
from rollbook.llm.vectors import rowwise_dot

NO_TARGET = -1

_PIECES_PER_STEP = 1632
_SCORING_BATCH_PIECES = 3168
_MAX_BUFFERED_VECTORS = 1 << 19

# Up to this exponent, sums of exponentials fit in float32 without subtracting the maximum.
_MAX_EXPONENT = 80


@dataclass(frozen=True)
class ModelShape:
    """The model's dimensions. Consecutive windows of a text share ``overlap`` tokens."""

    width: int = 16
    hidden: int = 32
    window: int = 64
    overlap: int = 32

    def __post_init__(self):
        if not 0 <= self.overlap < self.window:
            raise ValueError("the overlap must be shorter than the window")

    def windows_for(self, num_tokens: int) -> int:
        """Return the number of windows needed to advance by ``num_tokens`` tokens."""
        return -(-num_tokens // (self.window - self.overlap))

    def parameters(self, vocab_size: int) -> dict[str, tuple[int, int]]:
        return {
            "embedding": (vocab_size, self.width),
            "position": (self.window, self.width),
            "query": (self.width, self.width),
            "value": (self.width, self.width),
            "expand": (self.width, self.hidden),
            "contract": (self.hidden, self.width),
            "fork": (vocab_size - 1, self.width),
            "fork_bias": (vocab_size - 1, 1),
        }


def context_windows(
    texts: RaggedArray, boundary_id: int, shape: ModelShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split token sequences into overlapping windows; return text indices, inputs and targets.

    ``boundary_id`` is the first input and the last target of each text. Every token and end of text
    is the target of exactly one position; overlaps and padding have ``NO_TARGET``.
    """
    stride = shape.window - shape.overlap
    target_counts = texts.sizes + 1
    counts = np.maximum(-(-(target_counts - shape.overlap) // stride), 1)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    offsets = concat_ranges(0, counts) * stride
    stream = np.insert(texts.values.astype(np.int32), texts.bounds, boundary_id)
    stream = np.pad(stream, (0, shape.window), constant_values=boundary_id)
    spans = np.lib.stride_tricks.sliding_window_view(stream, shape.window + 1)
    spans = spans[texts.bounds[text_ids] + text_ids + offsets]
    positions = np.arange(shape.window)
    target_mask = (positions >= (offsets > 0)[:, None] * shape.overlap) & (
        positions < (target_counts[text_ids] - offsets)[:, None]
    )
    return (
        text_ids,
        spans[:, :-1],
        np.where(target_mask, spans[:, 1:], np.int32(NO_TARGET)),
    )


@dataclass(frozen=True)
class AttentionModel:
    """Huffman paths and a two-row ``state``: flattened weights and their Adagrad accumulators.

    A path lists ``2 * node + branch`` for each internal node between the root and a token.
    """

    shape: ModelShape
    paths: RaggedArray
    state: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, shape: ModelShape, seed: int
    ) -> AttentionModel:
        """Initialise as the unigram model of positive ``counts``, which training then refines."""
        paths, log_odds = _build_huffman_tree(counts)
        size = sum(math.prod(dims) for dims in shape.parameters(len(counts)).values())
        model = cls(
            shape,
            paths,
            np.stack([np.zeros(size, np.float32), np.ones(size, np.float32)]),
        )
        weights = model.weights()
        rng = np.random.default_rng(seed)
        for name in ("embedding", "position", "query", "value", "expand", "contract"):
            values = getattr(weights, name)
            values += rng.standard_normal(values.shape) / math.sqrt(shape.width)
        weights.fork_bias[:, 0] = log_odds
        return model

    @property
    def boundary(self) -> int:
        """The id of the text separator, which is the last token in the vocabulary."""
        return len(self.paths) - 1

    def weights(self, row: int = 0) -> SimpleNamespace:
        """View a row of the state as named matrices."""
        shapes = self.shape.parameters(len(self.paths))
        parts = np.split(
            self.state[row], np.cumsum([math.prod(s) for s in shapes.values()])
        )
        return SimpleNamespace(
            **{n: part.reshape(shapes[n]) for n, part in zip(shapes, parts)}
        )

    def log_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log probability of each token sequence, including its end token."""
        windows = context_windows(texts, self.boundary, self.shape)
        totals = np.zeros(len(texts))
        batch_size = self.shape.windows_for(_MAX_BUFFERED_VECTORS)
        for batch in zip(*(_split_batches(column, batch_size) for column in windows)):
            totals += np.bincount(*self._predictions(*batch), len(texts))
        return totals

    def _predictions(
        self, text_ids: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and target log probability of each position in a window batch."""
        weights = self.weights()
        is_first = run_start_mask(text_ids)
        # Only a text's first window has targets inside the overlap.
        parts = [(is_first, 0), (~is_first, self.shape.overlap)]
        tokens = np.concatenate([targets[part, skip:].ravel() for part, skip in parts])
        order = stable_argsort(tokens)
        ranks = np.empty(len(tokens), np.int64)
        ranks[order] = np.arange(len(order))
        outputs = np.empty((len(tokens), self.shape.width), self.state.dtype)
        for part, skip in parts:
            for batch in _split_batches(
                inputs[part], self.shape.windows_for(_SCORING_BATCH_PIECES)
            ):
                output = _forward(weights, batch, skip).final
                _put_rows(outputs, ranks[: len(output)], output)
                ranks = ranks[len(output) :]
        text_ids = [
            np.repeat(text_ids[part], self.shape.window - skip) for part, skip in parts
        ]
        return np.concatenate(text_ids).take(order), self._log_chances(
            outputs, tokens.take(order)
        )

    def _log_chances(self, outputs: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return log probabilities of sorted target tokens, using one matmul per distinct token."""
        runs = run_bounds(tokens)[int(tokens[0] == NO_TARGET) :]
        weights = self.weights()
        paths = self.paths.take(tokens[runs[:-1]])
        nodes, branches = np.divmod(paths.values, 2)
        signed_weights = weights.fork[nodes]
        bias = weights.fork_bias[nodes]
        signed_weights[branches == 1] *= -1
        bias[branches == 1] *= -1
        inverse_probs = np.ones(len(tokens))
        for (start, end), (root, leaf) in zip(
            pairwise(runs.tolist()), pairwise(paths.bounds)
        ):
            odds = np.dot(signed_weights[root:leaf], outputs[start:end].T)
            odds += bias[root:leaf]
            np.exp(np.minimum(odds, _MAX_EXPONENT, out=odds), out=odds)
            odds += 1
            np.multiply.reduce(odds, dtype=np.float64, out=inverse_probs[start:end])
        return -np.log(inverse_probs)

    def trained_on(
        self, inputs: np.ndarray, targets: np.ndarray, lr: float
    ) -> AttentionModel:
        """Return a copy of the model after one Adagrad step per batch of windows."""
        model = replace(self, state=self.state.copy())
        weights = model.weights()
        sum_squares = model.weights(row=1)
        batch_size = self.shape.windows_for(_PIECES_PER_STEP)
        for batch in zip(
            _split_batches(inputs, batch_size), _split_batches(targets, batch_size)
        ):
            for name, (rows, grads) in self._gradients_at(weights, *batch).items():
                _adagrad_step(
                    getattr(weights, name), getattr(sum_squares, name), rows, grads, lr
                )
        return model

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return each matrix's affected rows and their gradients for a batch's summed loss."""
        return self._gradients_at(self.weights(), inputs, targets)

    @cached_property
    def _depths(self) -> np.ndarray:
        """Path lengths with a trailing zero for ``NO_TARGET``, downcast for faster sorting."""
        depths = np.append(self.paths.sizes, 0)
        return depths.astype(np.min_scalar_type(depths.max()))

    def _gradients_at(
        self, weights: SimpleNamespace, inputs: np.ndarray, targets: np.ndarray
    ) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        width = self.shape.width
        is_first = targets[:, 0] != NO_TARGET
        parts = [
            (is_first.nonzero()[0], 0),
            ((~is_first).nonzero()[0], self.shape.overlap),
        ]
        parts = [(part, skip) for part, skip in parts if len(part)]
        activations = [_forward(weights, inputs[part], skip) for part, skip in parts]
        output = np.concatenate([acts.final for acts in activations])
        tokens = np.concatenate([targets[part, skip:].ravel() for part, skip in parts])
        depths = self._depths.take(tokens)
        depth_counts = np.bincount(depths)
        scored = depths.argsort(kind="stable")[depth_counts[0] :]
        paths = self.paths.take(tokens.take(scored).astype(np.intp))
        d_scored, tree_grads = _hierarchical_softmax_gradients(
            weights, output.take(scored, axis=0), paths, depth_counts[1:]
        )
        d_output = np.zeros(output.shape, output.dtype)
        _put_rows(d_output, scored, d_scored)

        d_embedded = np.empty((*inputs.shape, width), output.dtype)
        block_grads = []
        for (part, _), acts in zip(parts, activations):
            d_embedded[part], grads = _backward(
                weights, acts, d_output[: len(acts.final)]
            )
            d_output = d_output[len(acts.final) :]
            block_grads.append(grads)

        input_ids, order, starts = _group_rows(inputs.ravel(), len(self.paths))
        token_grads = d_embedded.reshape(-1, width).take(order, axis=0)
        all_rows = slice(None)
        return {
            "embedding": (input_ids, np.add.reduceat(token_grads, starts)),
            "position": (all_rows, d_embedded.sum(axis=0)),
            **{
                name: (all_rows, sum(grads[name] for grads in block_grads))
                for name in block_grads[0]
            },
            **tree_grads,
        }


class _Activations(NamedTuple):
    """Forward activations per window; fields from ``asking`` on have one row per position."""

    read: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    asking: np.ndarray
    mixed: np.ndarray
    attended: np.ndarray
    expanded: np.ndarray
    final: np.ndarray


def _forward(weights: SimpleNamespace, inputs: np.ndarray, skip: int) -> _Activations:
    """Run the forward pass for all but the first ``skip`` positions, which are only attended to.

    With a single head, the key projection is folded into the query projection.
    """
    width = weights.position.shape[1]
    embedded = weights.embedding.take(inputs, axis=0)
    embedded += weights.position
    query_inputs = embedded[:, skip:].reshape(-1, width)
    queries = (query_inputs @ (weights.query * width**-0.5)).reshape(
        len(embedded), -1, width
    )

    keys = embedded.mT.copy()
    scores = queries @ keys
    mask = _causal_mask(embedded.shape[1], skip, embedded.dtype)
    if max(scores.max(), -scores.min()) > _MAX_EXPONENT:
        scores[:, mask == 0] = -np.inf
        scores -= scores.max(axis=2, keepdims=True)
    attention = np.exp(scores, out=scores)
    attention *= mask
    attention *= 1 / (attention @ np.ones((scores.shape[2], 1), scores.dtype))

    context = (attention @ embedded).reshape(-1, width)
    attended = context @ weights.value
    attended += query_inputs
    hidden = attended @ weights.expand
    np.maximum(hidden, np.zeros(hidden.shape, hidden.dtype), out=hidden)
    output = hidden @ weights.contract
    output += attended
    return _Activations(
        embedded,
        keys,
        queries,
        attention,
        query_inputs,
        context,
        attended,
        hidden,
        output,
    )


@cache
def _causal_mask(window: int, skip: int, kind: np.dtype) -> np.ndarray:
    return np.tri(window - skip, window, skip, dtype=kind)


def _backward(
    weights: SimpleNamespace, acts: _Activations, d_output: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the gradients of the block's input embeddings and of its weight matrices."""
    width = acts.read.shape[2]
    skip = acts.read.shape[1] - acts.queries.shape[1]
    d_hidden = d_output @ weights.contract.T
    d_hidden *= acts.expanded > 0
    d_attended = d_hidden @ weights.expand.T
    d_attended += d_output

    d_context = (d_attended @ weights.value.T).reshape(acts.queries.shape)
    d_scores = d_context @ acts.keys
    d_scores -= rowwise_dot(d_context, acts.mixed.reshape(d_context.shape))[..., None]
    d_scores *= acts.attention
    d_queries = (d_scores @ acts.read).reshape(-1, width) * width**-0.5
    d_embedded = acts.attention.mT @ d_context
    d_embedded += d_scores.mT @ acts.queries
    d_query_inputs = d_queries @ weights.query.T
    d_query_inputs += d_attended
    d_embedded[:, skip:] += d_query_inputs.reshape(d_context.shape)
    return d_embedded, {
        "query": acts.asking.T @ d_queries,
        "value": acts.mixed.T @ d_attended,
        "expand": acts.attended.T @ d_hidden,
        "contract": acts.expanded.T @ d_output,
    }


def _hierarchical_softmax_gradients(
    weights: SimpleNamespace,
    output: np.ndarray,
    paths: RaggedArray,
    depth_counts: np.ndarray,
) -> tuple[np.ndarray, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """Return the gradients of the block's output and of the tree nodes along ``paths``.

    Paths must be sorted by length, with ``depth_counts`` of each. Equal lengths share a matmul.
    """
    nodes = (paths.values >> 1).astype(np.intp)
    groups = []
    node_weights = weights.fork.take(nodes, axis=0)
    d_output = np.empty_like(output)
    errors = np.empty(len(nodes), output.dtype)
    for start, end in pairwise(
        sizes_to_bounds(depth_counts[depth_counts > 0]).tolist()
    ):
        steps = slice(paths.bounds[start], paths.bounds[end])
        group_errors = errors[steps].reshape(end - start, -1)
        group_weights = node_weights[steps].reshape(*group_errors.shape, -1)
        np.matmul(
            group_weights, output[start:end, :, None], out=group_errors[..., None]
        )
        groups.append((group_errors[:, None], group_weights, d_output[start:end, None]))
    errors += weights.fork_bias.take(nodes)
    errors *= 0.5
    np.tanh(errors, out=errors)
    errors *= 0.5
    errors += 0.5 - (paths.values & 1).astype(output.dtype)
    for group_errors, group_weights, group_grads in groups:
        np.matmul(group_errors, group_weights, out=group_grads)

    rows, order, starts = _group_rows(nodes, len(weights.fork))
    errors = errors.take(order)
    node_grads = output.take(paths.owners().take(order), axis=0)
    node_grads *= errors[:, None]
    return d_output, {
        "fork": (rows, np.add.reduceat(node_grads, starts)),
        "fork_bias": (rows, np.add.reduceat(errors, starts)[:, None]),
    }


def _adagrad_step(
    weights: np.ndarray,
    sum_squares: np.ndarray,
    rows: np.ndarray | slice,
    grads: np.ndarray,
    lr: float,
) -> None:
    """Apply an in-place Adagrad update to distinct rows of a matrix."""
    if isinstance(rows, slice):
        sum_squares[rows] += grads**2
        weights[rows] -= lr * grads / np.sqrt(sum_squares[rows])
    else:
        row_weights = weights.take(rows, axis=0)
        row_sum_squares = sum_squares.take(rows, axis=0)
        _adagrad_step(row_weights, row_sum_squares, slice(None), grads, lr)
        _put_rows(weights, rows, row_weights)
        _put_rows(sum_squares, rows, row_sum_squares)


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Set ``matrix[rows] = values`` for contiguous matrices of one dtype, copying whole rows."""
    row_dtype = f"V{matrix.shape[1] * matrix.itemsize}"
    matrix.view(row_dtype).put(rows, values.view(row_dtype))


def _split_batches(windows: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return [
        windows[start : start + batch_size]
        for start in range(0, len(windows), batch_size)
    ]


def _group_rows(
    rows: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group row indices below ``limit``; return distinct indices, sort order and group starts."""
    rows = rows.astype(np.min_scalar_type(limit))
    order = rows.argsort(kind="stable")
    rows = rows.take(order)
    (starts,) = run_start_mask(rows).nonzero()
    return rows.take(starts).astype(np.intp), order, starts


def _build_huffman_tree(counts: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return each token's path and each internal node's count-based log odds of branch 1."""
    vocab_size = len(counts)
    heap = sorted(zip(counts.tolist(), range(vocab_size)))
    children, log_odds = [], []
    while len(heap) > 1:
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        heapq.heappush(heap, (left_count + right_count, vocab_size + len(children)))
        children.append((left, right))
        log_odds.append(math.log(right_count / left_count))
    paths = [[]] * (vocab_size + len(children))
    for node in reversed(range(len(children))):
        for branch, child in enumerate(children[node]):
            paths[child] = [*paths[vocab_size + node], 2 * node + branch]
    steps = np.array([step for path in paths[:vocab_size] for step in path], np.int32)
    return RaggedArray(
        steps, sizes_to_bounds([len(path) for path in paths[:vocab_size]])
    ), np.array(log_odds)
