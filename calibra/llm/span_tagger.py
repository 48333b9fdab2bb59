"""A character tagger in numpy: a bidirectional LSTM under a linear-chain CRF.

Tag 0 is "outside"; kind k has tag 2k + 1 for a span's first character and 2k + 2 for
the rest.  Fitting follows the gradient of the CRF's log-likelihood with Adam; equal
examples, settings and seed give equal weights.
"""

from __future__ import annotations

import numpy as np

# Character ids: 0 pads, 1 to 128 are ASCII, 129 is any other character.
CHARACTERS = 130


def character_ids(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return (np.minimum(codes, CHARACTERS - 2) + 1).astype(np.uint8)


class SpanTagger:
    def __init__(self, kinds: int, hidden: int = 24, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, 2 * kinds + 1

        def noise(*shape):
            return rng.normal(0, 0.15, shape).astype(np.float32)

        # Gates in the order input, forget, output, candidate; the first axis is the reading direction.
        self.weights = {"input": noise(2, CHARACTERS, 4 * hidden), "state": noise(2, hidden, 4 * hidden),
                        "emit": noise(2 * hidden, self.tags), "bias": np.zeros(self.tags, np.float32),
                        "follow": np.zeros((self.tags, self.tags), np.float32)}
        self.weights["input"][:, :, hidden:2 * hidden] += 1.0  # remember by default

    def _read(self, ids: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, row, unit) of one direction; ``keep`` receives what the gradient needs."""
        n = self.hidden
        inputs, state = self.weights["input"][way], self.weights["state"][way]
        h = c = np.zeros((ids.shape[1], n), np.float32)
        out = np.empty((*ids.shape, n), np.float32)
        for t in range(len(ids))[::-1 if way else 1]:
            z = inputs[ids[t]] + h @ state
            z[:, :3 * n] *= 0.5
            np.tanh(z, out=z)
            z[:, :3 * n] += 1.0
            z[:, :3 * n] *= 0.5
            i, f, o, g = (z[:, k * n:(k + 1) * n] for k in range(4))
            before, c = c, f * c + i * g
            top = np.tanh(c)
            if keep is not None:
                keep.append((t, h, before, top, z))
            h = out[t] = o * top
        return out

    def emissions(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag scores (time, row, tag) of rows of character ids, and the hidden states behind them."""
        ids = ids.T
        states = np.concatenate([self._read(ids, way) for way in (0, 1)], axis=2)
        return states @ self.weights["emit"] + self.weights["bias"], states

    def gradient(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags a row, and its gradient by weight."""
        w, n, rows = self.weights, self.hidden, len(ids)
        ids, tags = ids.T, tags.T
        kept = [[], []]
        states = np.concatenate([self._read(ids, way, kept[way]) for way in (0, 1)], axis=2)
        loss, by_emission, by_follow = self._chain(states @ w["emit"] + w["bias"], tags)
        by_emission, by_follow = by_emission / rows, by_follow / rows
        grad = {"follow": by_follow, "bias": by_emission.sum((0, 1)),
                "emit": np.tensordot(states, by_emission, ([0, 1], [0, 1])),
                "input": np.zeros_like(w["input"]), "state": np.zeros_like(w["state"])}
        by_states = by_emission @ w["emit"].T
        shown = (ids.ravel() == np.arange(CHARACTERS)[:, None]).astype(np.float32)
        for way in (0, 1):
            dh = dc = np.zeros((rows, n), np.float32)
            by_input = np.empty((*ids.shape, 4 * n), np.float32)
            for t, h, before, top, z in reversed(kept[way]):
                i, f, o, g = (z[:, k * n:(k + 1) * n] for k in range(4))
                dh = dh + by_states[t, :, way * n:(way + 1) * n]
                dc = dc + dh * o * (1 - top * top)
                dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * top * o * (1 - o),
                                     dc * i * (1 - g * g)], axis=1)
                by_input[t] = dz
                grad["state"][way] += h.T @ dz
                dh, dc = dz @ w["state"][way].T, dc * f
            grad["input"][way] = shown @ by_input.reshape(-1, 4 * n)
        return loss / rows, grad

    def _chain(self, scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Negative log-likelihood of the chains and its gradient by tag score and by transition."""
        steps, rows, k = scores.shape
        follow = self.weights["follow"]
        top = scores.max(2, keepdims=True)
        local, across = np.exp(scores - top), np.exp(follow)
        ahead, scale = np.empty_like(local), np.empty((steps, rows, 1), np.float32)
        for t in range(steps):
            a = local[t] if t == 0 else (ahead[t - 1] @ across) * local[t]
            scale[t] = a.sum(1, keepdims=True)
            ahead[t] = a / scale[t]
        behind = np.ones((rows, k), np.float32)
        grad, by_follow = np.empty_like(scores), np.zeros_like(follow)
        for t in reversed(range(steps)):
            grad[t] = ahead[t] * behind
            if t:
                right = local[t] * behind / scale[t]
                by_follow += (ahead[t - 1].T @ right) * across
                behind = right @ across.T
        step, row = np.indices(tags.shape)
        picked = float(scores[step, row, tags].sum()) + float(follow[tags[:-1], tags[1:]].sum())
        grad[step, row, tags] -= 1.0
        np.subtract.at(by_follow, (tags[:-1].ravel(), tags[1:].ravel()), 1.0)
        return float(np.log(scale).sum() + top.sum()) - picked, grad, by_follow

    def fit(self, ids: np.ndarray, tags: np.ndarray, epochs: int = 6, batch: int = 128, rate: float = 0.02,
            seed: int = 1) -> SpanTagger:
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, epochs * -(-len(ids) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(ids))
            for at in range(0, len(ids), batch):
                rows = order[at:at + batch]
                _, grad = self.gradient(ids[rows], tags[rows])
                size = np.sqrt(sum(float((g * g).sum()) for g in grad.values()))
                step += 1
                now = rate * (1.0 - 0.9 * step / steps)  # falls evenly to a tenth
                for k, g in grad.items():
                    g = g * min(1.0, 5.0 / (size + 1e-9))
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= now * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def spans(self, ids: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """Spans of every row's best tag sequence: row, kind, start, end, and log-odds against "outside"."""
        scores, _ = self.emissions(ids)
        follow = self.weights["follow"]
        by_tag = np.ascontiguousarray(scores.transpose(0, 2, 1))
        best, back = by_tag[0], np.zeros((len(scores), self.tags, len(ids)), np.int8)
        for t in range(1, len(scores)):
            top = best[0] + follow[0][:, None]
            for before in range(1, self.tags):
                path = best[before] + follow[before][:, None]
                np.copyto(back[t], before, where=path > top)
                np.maximum(top, path, out=top)
            best = top + by_tag[t]
        tags = np.empty(scores.shape[:2], np.int64)
        tags[-1] = best.argmax(0)
        row = np.arange(len(ids))
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = back[t][tags[t], row]
        odds = np.take_along_axis(scores, tags[:, :, None], 2)[:, :, 0] - scores[:, :, 0]
        kind = np.where(tags > 0, (tags - 1) // 2, -1)
        found = []
        for r in np.flatnonzero((kind >= 0).any(0)).tolist():
            mine = kind[:, r]
            starts = (mine >= 0) & ((np.diff(mine, prepend=-1) != 0) | (tags[:, r] % 2 == 1))
            for start in np.flatnonzero(starts).tolist():
                end = start + 1
                while end < len(mine) and mine[end] == mine[start] and not starts[end]:
                    end += 1
                found.append((r, int(mine[start]), start, end, float(odds[start:end, r].sum())))
        return found
