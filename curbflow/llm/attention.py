"""A small causal self-attention language model over subword ids, with forward and backward passes in numpy.

It has token and position embeddings, one attention head and one feed-forward layer, each with a residual connection.
With a single head, the query and key matrices only appear as a product, as do the value and output matrices, so each
pair is fused into one matrix. The output is a two-level hierarchical softmax, first over frequency-based classes and
then within the class (Goodman, 2001). Its bias comes from corpus frequencies, so the untrained model is equivalent
to the corpus unigram model.

Batches are processed in tiles that fit in a core's cache, with one row per scored position. Only the output layer
processes the whole batch at once, with one column per position, so that even rare classes vectorize efficiently.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from curbflow.llm.arrays import RaggedArray, run_start_mask

Weights = dict[str, np.ndarray]

# Avoid powers of two, which would cause cache conflict misses between array rows.
_WINDOWS_PER_BATCH = 2000
_WINDOWS_PER_TILE = 400
# Logits are clipped to this bound to prevent overflow and underflow in the exponential.
_LOGIT_BOUND = 40
_BITS_PER_NAT = 1 / math.log(2)
# float32 layout: the number of sign and exponent bits, and the exponent bias.
_HEAD_BITS, _EXPONENT_BIAS = 9, 127


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. The defaults allow training and scoring a full corpus on CPUs; raising any adds cost.

    Each sliding window has ``window`` tokens and scores the last ``stride``; earlier tokens overlap the previous
    window and provide context. Every subword in the corpus gets its own weights, unless ``shortlist`` limits this
    to the N most frequent. The remaining subwords share one symbol and split its probability by frequency.
    """

    width: int = 8
    hidden: int = 16
    window: int = 16
    stride: int = 12
    shortlist: int | None = None
    classes: int = 20

    @property
    def overlap(self) -> int:
        return self.window - self.stride


class WindowBatch(NamedTuple):
    """A batch of input symbols, with ``targets`` sorted by class and their flat token indices in ``places``.

    ``order`` is the permutation that sorts the scored positions by class. Padding positions past the end of a text
    sort last and have no target.
    """

    inputs: np.ndarray
    order: np.ndarray
    targets: np.ndarray
    places: np.ndarray


class _Activations(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    scale: np.ndarray
    context: np.ndarray
    mixed: np.ndarray
    inner: np.ndarray
    states: np.ndarray


class _ClassSoftmax(NamedTuple):
    """Hierarchical softmax terms for the targets in one class, selected by the slice ``own``.

    ``odds`` holds exponentiated logits: one row per class, followed by one row per symbol in ``members``.
    Each probability is ``prior * odds * scale``. ``wanted`` holds the targets' flat indices into ``odds``.
    """

    number: int
    members: slice
    own: slice
    outputs: np.ndarray
    odds: np.ndarray
    class_scale: np.ndarray
    symbol_scale: np.ndarray
    wanted: np.ndarray


class AttentionModel:
    """A self-attention language model initialized from the corpus subword frequencies in ``counts``."""

    def __init__(
        self, counts: np.ndarray, config: ModelConfig = ModelConfig(), seed: int = 0
    ):
        if not 0 < config.stride <= config.window:
            raise ValueError(
                "The stride must be positive and no longer than the window."
            )
        self.shape = config
        self.id_type = np.min_scalar_type(len(counts) - 1)
        top_ids = np.argsort(-counts, kind="stable")[
            : min(np.count_nonzero(counts), len(counts) - 1)
        ][: config.shortlist]
        self._symbol_of = np.zeros(len(counts), np.min_scalar_type(len(top_ids)))
        self._symbol_of[top_ids] = 1 + np.arange(len(top_ids))
        freqs = np.bincount(self._symbol_of, counts + 1.0)
        self._log_share = np.log((counts + 1.0) / freqs[self._symbol_of])
        self._start = len(freqs)

        # Balancing classes by total square-root frequency minimizes the cost of the two-level softmax.
        sqrt_freqs = np.sqrt(freqs)
        is_class_start = run_start_mask(
            (
                (np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum() * config.classes
            ).astype(int)
        )
        self._class_of = (np.cumsum(is_class_start) - 1).astype(
            np.min_scalar_type(config.classes)
        )
        self._members = [
            slice(*bounds)
            for bounds in pairwise(
                [*np.flatnonzero(is_class_start).tolist(), len(freqs)]
            )
        ]
        class_freqs = np.bincount(self._class_of, freqs)
        self._prior = freqs / freqs.sum()
        self._class_prior = (class_freqs / freqs.sum()).astype(np.float32)
        self._symbol_prior = (freqs / class_freqs[self._class_of]).astype(np.float32)
        self._visible = np.tri(config.window, dtype=np.float32)[config.overlap :]

        rng = np.random.default_rng(seed)
        width = config.width
        weight_specs = {
            "tokens": ((len(freqs) + 1, width), 0.3),
            "positions": ((config.window, width), 0.3),
            "query": ((width, width), 1 / width),
            "value": ((width, width), 1 / width),
            "expand": ((width, config.hidden), width**-0.5),
            "contract": ((config.hidden, width), 1 / config.hidden),
            "classes": ((len(class_freqs), width), 0),
            "symbols": ((len(freqs), width), 0),
        }
        self.weights: Weights = {
            name: rng.normal(0, std, size).astype(np.float32)
            for name, (size, std) in weight_specs.items()
        }

    def log_probabilities(self, texts: RaggedArray) -> RaggedArray:
        """Return each token's natural log probability, conditioned on the preceding tokens in its window."""
        symbols = texts.with_values(self._symbol_of.take(texts.values))
        row_indices, starts = symbols.pieces(self.shape.stride)
        log_probs = self._log_share.take(texts.values)
        for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch_slice = slice(offset, offset + _WINDOWS_PER_BATCH)
            batch = self._windows(
                symbols, row_indices[batch_slice], starts[batch_slice]
            )
            log_probs[batch.places] += np.log(self._chances(batch))
        return texts.with_values(log_probs)

    def trained(
        self, corpus: Iterable[RaggedArray], learning_rate: float = 0.03
    ) -> tuple[Weights, int]:
        """Run one epoch of Adam and return the new weights and the token count, without modifying the model."""
        weights = {name: value.copy() for name, value in self.weights.items()}
        moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }
        num_tokens = 0
        for step, batch in enumerate(self.batches(corpus), start=1):
            num_tokens += len(batch.targets)
            step_size = learning_rate * (1 - 0.99**step) / (1 + step / 100) ** 0.5
            for name, gradient in self.gradients(weights, batch).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.2 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                weights[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
                )
        return weights, num_tokens

    def batches(self, corpus: Iterable[RaggedArray]) -> Iterator[WindowBatch]:
        """Yield mini-batches that cover every window once, shuffled within each chunk of the corpus.

        The batch size ramps up, more slowly for an untrained model, so a small corpus still gets many update steps.
        """
        rng = np.random.default_rng(0)
        batch_size = 0
        size_increment = 200 if self.weights["classes"].any() else 2
        for texts in corpus:
            symbols = texts.with_values(self._symbol_of.take(texts.values))
            row_indices, starts = symbols.pieces(self.shape.stride)
            order = rng.permutation(len(starts))
            while len(order):
                batch_size = min(batch_size + size_increment, _WINDOWS_PER_BATCH)
                batch_indices = order[:batch_size]
                order = order[batch_size:]
                yield self._windows(
                    symbols, row_indices[batch_indices], starts[batch_indices]
                )

    def gradients(self, weights: Weights, batch: WindowBatch) -> Weights:
        """Compute the gradients of the batch's negative log-likelihood."""
        tiles = [
            self._attend(weights, inputs) for inputs in _split_into_tiles(batch.inputs)
        ]
        gradients, d_states = self._output_gradients(
            weights, _gather_target_states(tiles, batch), batch
        )
        d_tiles = _split_into_tiles(d_states.reshape(len(batch.inputs), -1))
        tile_gradients, d_inputs = zip(
            *(self._back_propagate(weights, *tile) for tile in zip(tiles, d_tiles))
        )
        d_embedded = np.concatenate(d_inputs)
        return gradients | {
            "tokens": _sums_by_symbol(batch.inputs, d_embedded, len(weights["tokens"])),
            "positions": d_embedded.sum(axis=0),
            **{
                name: sum(tile[name] for tile in tile_gradients)
                for name in tile_gradients[0]
            },
        }

    def _windows(
        self, symbols: RaggedArray, row_indices: np.ndarray, starts: np.ndarray
    ) -> WindowBatch:
        """Build the windows whose targets begin at ``starts``, left-padding each text with the start symbol."""
        prefix_len = self.shape.overlap + 1
        positions = starts[:, None] + np.arange(-prefix_len, self.shape.stride)
        sequence = symbols.values.take(positions, mode="clip").astype(np.intp)
        sequence[:, :prefix_len][
            positions[:, :prefix_len] < symbols.offsets[row_indices, None]
        ] = self._start
        targets = sequence[:, prefix_len:].ravel()
        positions = positions[:, prefix_len:].copy()
        is_padding = (positions >= symbols.offsets[row_indices + 1, None]).ravel()
        class_ids = self._class_of.take(targets)
        class_ids[is_padding] = len(self._members)
        order = np.argsort(class_ids, kind="stable")
        valid_indices = order[: len(order) - np.count_nonzero(is_padding)]
        return WindowBatch(
            sequence[:, :-1].copy(),
            order,
            targets.take(valid_indices),
            positions.take(valid_indices),
        )

    def _attend(self, weights: Weights, inputs: np.ndarray) -> _Activations:
        width = self.shape.width
        window = self.shape.window
        embedded = weights["tokens"].take(inputs, axis=0)
        embedded += weights["positions"]
        keys = embedded.mT.copy()
        query_inputs = embedded[:, self.shape.overlap :].reshape(-1, width)
        queries = (query_inputs @ weights["query"]).reshape(len(inputs), -1, width)
        attention = _exponentiate(queries * _BITS_PER_NAT @ keys)
        attention *= self._visible
        scale = 1 / _row_sums(attention.reshape(-1, window), width)
        context = (attention @ embedded).reshape(-1, width)
        context *= scale
        attn_out = context @ weights["value"]
        attn_out += query_inputs
        hidden = attn_out @ weights["expand"]
        hidden_by_window = hidden.reshape(len(inputs), -1)
        np.maximum(
            hidden_by_window, np.zeros_like(hidden_by_window[0]), out=hidden_by_window
        )
        states = hidden @ weights["contract"]
        states += attn_out
        return _Activations(
            embedded,
            keys,
            query_inputs,
            queries,
            attention,
            scale,
            context,
            attn_out,
            hidden,
            states,
        )

    def _back_propagate(
        self, weights: Weights, cache: _Activations, d_states: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate a tile's state gradients, returning gradients for the layer weights and input embeddings."""
        d_states = d_states.reshape(cache.states.shape)
        d_hidden = d_states @ weights["contract"].T.copy()
        d_hidden *= cache.inner > 0
        d_attn_out = d_hidden @ weights["expand"].T.copy()
        d_attn_out += d_states
        d_context = d_attn_out @ weights["value"].T.copy()
        d_context *= cache.scale

        d_sums = d_context.reshape(cache.queries.shape)
        d_logits = d_sums @ cache.keys
        d_logits -= _row_sums(d_context * cache.context, self.shape.window).reshape(
            d_logits.shape
        )
        d_logits *= cache.attention
        d_queries = (d_logits @ cache.embedded).reshape(d_states.shape)
        d_embedded = cache.attention.mT @ d_sums
        d_embedded += d_logits.mT @ cache.queries
        d_embedded[:, self.shape.overlap :] += (
            d_queries @ weights["query"].T.copy() + d_attn_out
        ).reshape(d_sums.shape)
        gradients = {
            "query": cache.current.T @ d_queries,
            "value": cache.context.T @ d_attn_out,
            "expand": cache.mixed.T @ d_hidden,
            "contract": (d_states.T @ cache.inner).T,
        }
        return gradients, d_embedded

    def _choices(
        self, weights: Weights, states: np.ndarray, batch: WindowBatch
    ) -> Iterator[_ClassSoftmax]:
        """Yield the two-level softmax terms for each class's targets. ``states`` must be in target order."""
        columns = np.arange(len(batch.targets))
        num_classes = len(self._members)
        bounds = np.searchsorted(
            self._class_of.take(batch.targets), np.arange(num_classes + 1)
        ).tolist()
        for class_id, (members, target_slice) in enumerate(
            zip(self._members, starmap(slice, pairwise(bounds)))
        ):
            outputs = np.concatenate([weights["classes"], weights["symbols"][members]])
            exp_logits = _exponentiate(
                outputs * _BITS_PER_NAT @ states[:, target_slice]
            )
            class_scale = 1 / (self._class_prior @ exp_logits[:num_classes])
            symbol_scale = 1 / (self._symbol_prior[members] @ exp_logits[num_classes:])
            flat_indices = (
                batch.targets[target_slice] + (num_classes - members.start)
            ) * exp_logits.shape[1] + columns[: exp_logits.shape[1]]
            yield _ClassSoftmax(
                class_id,
                members,
                target_slice,
                outputs,
                exp_logits,
                class_scale,
                symbol_scale,
                flat_indices,
            )

    def _chances(self, batch: WindowBatch) -> np.ndarray:
        """Return the predicted probability of each target."""
        states = _gather_target_states(
            (
                self._attend(self.weights, inputs)
                for inputs in _split_into_tiles(batch.inputs)
            ),
            batch,
        )
        probs = self._prior.take(batch.targets)
        for softmax in self._choices(self.weights, states, batch):
            probs[softmax.own] *= softmax.odds[softmax.number] * softmax.class_scale
            probs[softmax.own] *= (
                softmax.odds.take(softmax.wanted) * softmax.symbol_scale
            )
        return probs

    def _output_gradients(
        self, weights: Weights, states: np.ndarray, batch: WindowBatch
    ) -> tuple[Weights, np.ndarray]:
        gradients = {
            name: np.zeros_like(weights[name]) for name in ("classes", "symbols")
        }
        num_classes = len(self._members)
        inverse_priors = 1 / self._symbol_prior.take(batch.targets)
        for softmax in self._choices(weights, states, batch):
            errors = softmax.odds
            prior = np.concatenate(
                [self._class_prior, self._symbol_prior[softmax.members]]
            )
            errors[:num_classes] *= softmax.class_scale
            errors[num_classes:] *= softmax.symbol_scale
            errors[softmax.number] -= 1 / prior[softmax.number]
            np.subtract.at(errors.ravel(), softmax.wanted, inverse_priors[softmax.own])
            d_outputs = (states[:, softmax.own] @ errors.T * prior).T
            gradients["classes"] += d_outputs[:num_classes]
            gradients["symbols"][softmax.members] = d_outputs[num_classes:]
            # These states are no longer needed, so overwrite them in place with their gradients.
            states[:, softmax.own] = softmax.outputs.T * prior @ errors
        states[:, len(batch.targets) :] = 0
        inverse_order = np.empty_like(batch.order)
        inverse_order[batch.order] = np.arange(len(inverse_order))
        return gradients, np.stack(states, axis=1).take(inverse_order, axis=0)


def _split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[offset : offset + _WINDOWS_PER_TILE]
        for offset in range(0, len(rows), _WINDOWS_PER_TILE)
    ]


def _gather_target_states(
    tiles: Iterable[_Activations], batch: WindowBatch
) -> np.ndarray:
    """Concatenate the states of all tiles into a matrix with one column per position, in target order."""
    return (
        np.concatenate([tile.states for tile in tiles])
        .take(batch.order, axis=0)
        .T.copy()
    )


def _row_sums(rows: np.ndarray, num_columns: int) -> np.ndarray:
    """Repeat each row's sum across ``num_columns``. For short rows, matmul is much faster than sum and broadcast."""
    return rows @ np.ones((rows.shape[1], num_columns), rows.dtype)


def _sums_by_symbol(symbols: np.ndarray, vectors: np.ndarray, size: int) -> np.ndarray:
    """Sum the vectors by symbol id (scatter-add), returning one row for each of the ``size`` symbols."""
    sums = np.zeros((vectors.shape[-1], size), vectors.dtype)
    for total, values in zip(sums, vectors.reshape(symbols.size, -1).T):
        np.add.at(total, symbols.ravel(), values)
    return sums.T


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    """Approximate the exponential in place. ``logits`` must be pre-scaled by ``_BITS_PER_NAT``.

    Interpolates linearly between powers of two by writing the float's bits directly (Schraudolph, 1999). This is
    within 7% of the exact value and several times faster. Each softmax normalizes by the sum of the same
    approximate values, so its probabilities still sum to one.
    """
    bound = _LOGIT_BOUND * _BITS_PER_NAT
    if logits.size and (logits.max() > bound or logits.min() < -bound):
        np.clip(logits, -bound, bound, out=logits)
    # The addition puts the biased exponent in the mantissa as fixed point; the shift moves it to the exponent field.
    logits += (1 << _HEAD_BITS) + _EXPONENT_BIAS
    bits = logits.view(np.uint32)
    bits <<= _HEAD_BITS
    return logits
