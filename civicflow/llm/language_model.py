"""A linear-chain conditional random field that labels words with their language.

Each word has features: itself (the lexicon), its first and last letters, and its inner letter
runs. Learned transitions tie neighbouring words together, so that a run of words in another
language stands out while a single odd word does not. Forward-backward gives every word's
probability of each language.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

LETTERS = re.compile(r"[^\W\d_]+")
FEATURE_BITS = 17
STEPS = 48  # words in each training sequence
EPOCHS = 3
BATCH = 64
RATE = 0.3
REMEMBERED_WORDS = 400_000  # words whose scores a worker keeps; a full memory starts anew
PASS_WORDS = 1_000_000  # words scored at once, unless one text has more


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a text. The pattern also takes signs such as a half, which are no letters."""
    return [w for w in LETTERS.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def features(word: str) -> list[int]:
    """Ten hashed feature numbers of a lower-case word."""
    inner = len(word) // 2
    parts = (
        "w" + word, "1" + word[:1], "2" + word[:2], "3" + word[:3], "a" + word[-1:], "b" + word[-2:], "c" + word[-3:],
        "n" + word[inner - 1 : inner + 1], "n" + word[inner : inner + 2], "m" + word[max(0, inner - 1) : inner + 2],
    )
    return [crc32(p.encode("utf-8", "surrogatepass")) >> (32 - FEATURE_BITS) for p in parts]


def _chain(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward values of each word, scaled to sum to one.

    ``scores`` has a row for each word of all texts; ``starts`` and ``lengths`` place the texts,
    longest first, so that those still running at any step come first.
    """
    forward, backward = np.empty_like(scores), np.empty_like(scores)
    steps = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(steps), side="left")
    state = np.ones((len(lengths), scores.shape[1]), scores.dtype)
    for t in range(steps):
        m = running[t]
        at = starts[:m] + t
        state = (state[:m] @ moves if t else state[:m]) * scores[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    state = np.ones((len(lengths), scores.shape[1]), scores.dtype)
    for t in range(steps - 1, -1, -1):
        m = running[t]
        at = starts[:m] + t
        backward[at] = state[:m]
        after = (state[:m] * scores[at]) @ moves.T
        state[:m] = after / after.sum(1, keepdims=True)
    return forward, backward


class LanguageModel:
    """Weights of the features and transitions for a list of languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
        self.moves = np.zeros((len(languages), len(languages)), np.float32)
        self._forget()

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "weights": self.weights, "moves": self.moves}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(self.languages)), np.float32)

    @staticmethod
    def _likely(scores: np.ndarray) -> np.ndarray:
        return np.exp(scores - scores.max(-1, keepdims=True)) + np.float32(1e-9)

    def fit(self, texts: list[tuple[str, str]], seed: int = 1) -> LanguageModel:
        """Learn from (text, language) pairs.

        Half of the sequences join parts of texts in different languages, so that transitions
        learn what a change of language looks like.
        """
        rng = np.random.default_rng(seed)
        by_language: list[list[np.ndarray]] = [[] for _ in self.languages]
        seen: dict[str, list[int]] = {}
        for text, language in texts:
            words = words_of(text)
            found = [seen[w] if w in seen else seen.setdefault(w, features(w)) for w in words]
            if found:
                by_language[self.languages.index(language)].append(np.array(found))
        present = [k for k, found in enumerate(by_language) if found]
        if len(present) < 2:
            return self
        total = sum(len(t) for k in present for t in by_language[k])
        sequences, labels = [], []
        for _ in range(max(BATCH, total // STEPS)):
            cuts = [0, STEPS] if rng.random() < 0.5 else [0, *sorted(rng.integers(1, STEPS, rng.integers(1, 3))), STEPS]
            parts, marks = [], []
            for n in np.diff(cuts):
                k = present[rng.integers(len(present))]
                text = by_language[k][rng.integers(len(by_language[k]))]
                first = rng.integers(len(text))
                parts.append(text[np.arange(first, first + n) % len(text)])
                marks.append(np.full(n, k))
            sequences.append(np.concatenate(parts))
            labels.append(np.concatenate(marks))
        self._descend(np.array(sequences), np.array(labels), rng)
        return self

    def _descend(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        """Gradient steps on the likelihood of whole label sequences, scaled for each weight."""
        k = len(self.languages)
        grown, moved = np.full(self.weights.shape, 1e-2, np.float32), np.full(self.moves.shape, 1e-2, np.float32)
        for _ in range(EPOCHS):
            for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // BATCH)):
                ids, marks = x[batch], y[batch]
                n = len(batch)
                likely = self._likely(self.weights[ids].sum(2)).reshape(-1, k)
                moves = np.exp(self.moves)
                forward, backward = _chain(likely, moves, np.arange(n) * STEPS, np.full(n, STEPS))
                marginal = forward * backward
                marginal /= marginal.sum(1, keepdims=True)
                wanted = np.eye(k, dtype=np.float32)[marks]
                error = marginal.reshape(n, STEPS, k) - wanted
                flat = ids.ravel()
                slope = np.stack([
                    np.bincount(flat, np.repeat(error[..., j].ravel(), ids.shape[2]), len(self.weights)) for j in range(k)
                ], 1).astype(np.float32) / n
                pairs = forward.reshape(n, STEPS, k)[:, :-1, :, None] * moves * (backward * likely).reshape(n, STEPS, k)[:, 1:, None, :]
                pairs /= pairs.sum((2, 3), keepdims=True)
                turn = (pairs.sum((0, 1)) - np.einsum("nti,ntj->ij", wanted[:, :-1], wanted[:, 1:])) / n
                grown += slope**2
                moved += turn**2
                self.weights -= RATE * slope / np.sqrt(grown)
                self.moves -= RATE * turn / np.sqrt(moved)

    def _numbers(self, texts: list[list[str]]) -> np.ndarray:
        """Rows of ``self.scores`` for all words in order."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        new = [w for w in dict.fromkeys(w for words in texts for w in words) if w not in self.known]
        for lo in range(0, len(new), 50_000):
            part = new[lo : lo + 50_000]
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
            fresh = self._likely(self.weights[np.array([features(w) for w in part])].sum(1))
            self.scores = np.concatenate([self.scores, fresh])
        return np.fromiter((self.known[w] for words in texts for w in words), np.int64)

    def label(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text the probability of each language (columns) for each word (rows)."""
        found = [words_of(t) for t in texts]
        out: list[np.ndarray] = []
        lo = 0
        while lo < len(found):
            hi, size = lo, 0
            while hi < len(found) and (hi == lo or size + len(found[hi]) <= PASS_WORDS):
                size, hi = size + len(found[hi]), hi + 1
            part = found[lo:hi]
            lengths = np.array([len(w) for w in part])
            starts = np.cumsum(lengths) - lengths
            order = np.argsort(-lengths, kind="stable")
            forward, backward = _chain(self.scores_of(part), np.exp(self.moves), starts[order], lengths[order])
            forward *= backward
            forward /= forward.sum(1, keepdims=True)
            out += [forward[a : a + n] for a, n in zip(starts.tolist(), lengths.tolist())]
            lo = hi
        return out

    def scores_of(self, texts: list[list[str]]) -> np.ndarray:
        numbers = self._numbers(texts)
        return self.scores[numbers]
