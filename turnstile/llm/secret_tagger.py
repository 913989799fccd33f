"""A linear-chain conditional random field that tags tokens of a line as secret.

Each token gets the tag outside, begin or inside. A tag's score sums one weight
per feature of the token (its shape, its neighbours and traits of the whole
file) and one weight for the step from the tag before. Only a ``candidate``, a
token of 12 characters or more that is no plain word, may begin a secret, so lines
without a candidate need no decoding. A secret goes on without a blank: a token
that stands apart from the one before is never inside. Tokens that stand apart are
written with a leading blank.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\sA-Za-z0-9+/_-]")
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
MIN_LENGTH = 12
# Words of up to 19 letters, also joined by hyphens, slashes and the like.
PLAIN = re.compile(r"(?:[-_/+]|(?:[A-Za-z][a-z]{0,18}|[A-Z]{2,19})(?![A-Za-z0-9]))+")
LOWER = re.compile("[a-z]+")
UNSEEN = 0
FORBIDDEN = -1e9

Token = tuple[str, int, int]


def tokens_of(line: str) -> list[Token]:
    """The tokens of a line with start and end."""
    return [(m.group(), m.start(), m.end()) for m in TOKEN.finditer(line)]


def spaced(tokens: Sequence[Token]) -> list[str]:
    """The texts of the tokens, with a leading blank where one stands apart."""
    ends = [-1, *(end for _, _, end in tokens)]
    return [token if start == end else " " + token for (token, start, _), end in zip(tokens, ends)]


def is_candidate(token: str) -> bool:
    """Whether a secret may begin with this token."""
    token = token.lstrip(" ")
    return len(token) >= MIN_LENGTH and any(c in string.ascii_letters for c in token) and not PLAIN.fullmatch(token)


def _shape(token: str) -> list[str]:
    if not token[0].isascii() or not (token[0].isalnum() or token[0] in "+/_-"):
        return [f"mark {token}"] * 7
    kinds = ["0" if c in string.digits else "a" if c.islower() else "A" if c.isupper() else "-" for c in token]
    switches = sum(a != b for a, b in zip(kinds, kinds[1:]))
    letters = [c for c in token.lower() if c in string.ascii_lowercase]
    vowels = sum(c in "aeiou" for c in letters)
    return [
        "kinds " + "".join(sorted(set(kinds))),
        f"length {min(len(token), 64) // 4}",
        f"switches {10 * switches // len(token)}",
        f"variety {10 * len(set(token)) // min(len(token), 32)}",
        f"digits {10 * kinds.count('0') // len(token)}",
        f"vowels {10 * vowels // max(len(letters), 1)}",
        f"word {min(max(map(len, LOWER.findall(token)), default=0), 12)}",
    ]


def features(tokens: Sequence[str], file_traits: str) -> list[list[str]]:
    """The features of every spaced token; all tokens have the same number of them."""
    words = [token.lstrip(" ")[:24].lower() for token in tokens]
    shapes = [_shape(token.lstrip(" ")) for token in tokens]
    around = ["<s>"] * 4 + words + ["</s>"] * 2
    rows = []
    for i, shape in enumerate(shapes):
        near = [f"{k} {around[i + 4 + k]}" for k in (-4, -3, -2, -1, 1, 2)]
        place = f"candidate {is_candidate(tokens[i])}, apart {tokens[i][0] == ' '}"
        rows.append([*shape, *near, place, f"file {file_traits}"])
    return rows


def file_traits(text: str) -> str:
    """Coarse traits of a whole file: whether it looks like code or settings."""
    marks = sum(text.count(c) for c in "=;{}:")
    lines = text.count("\n") + 1
    return f"{min(marks // lines, 3)}"


@dataclass
class SecretTagger:
    """Feature numbers with their weights per tag, and the weights of tag steps."""

    numbers: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def tag(self, tokens: Sequence[str], traits: str) -> list[int]:
        """The best tag sequence of spaced tokens, by the Viterbi algorithm."""
        numbers = [[self.numbers.get(f, UNSEEN) for f in row] for row in features(tokens, traits)]
        scores = self.weights[np.array(numbers)].sum(axis=1) + _limits(tokens)
        best, back = scores[0] + self.steps[OUTSIDE], []
        for row in scores[1:]:
            paths = best[:, None] + self.steps
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for pointers in reversed(back):
            tags.append(int(pointers[tags[-1]]))
        return tags[::-1]

    def spans(self, line: str, traits: str) -> list[tuple[int, int]]:
        """Start and end of every secret in a line."""
        tokens, found = tokens_of(line), []
        for tag, (_, start, end) in zip(self.tag(spaced(tokens), traits) if tokens else (), tokens):
            if tag == BEGIN:
                found.append((start, end))
            elif tag == INSIDE:
                found[-1] = (found[-1][0], end)
        return found


def _limits(tokens: Sequence[str]) -> np.ndarray:
    """Scores that forbid a secret to begin at anything but a candidate, and to go on after a blank."""
    limits = np.zeros((len(tokens), 3))
    limits[[token[0] == " " for token in tokens], INSIDE] = FORBIDDEN
    limits[[not is_candidate(token) for token in tokens], BEGIN] = FORBIDDEN
    return limits


Example = tuple[list[str], list[int], str]


def _secret(draw: random.Random, plain: list[str]) -> list[str]:
    """Tokens of a random secret: one part, or several with dots, some after a short word."""
    letters = string.ascii_letters + string.digits
    alphabets = [
        "0123456789abcdef", letters, letters, letters + "_-", letters + "+/", string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits, string.ascii_letters,
    ]
    alphabet = draw.choice(alphabets)
    part = lambda: "".join(draw.choices(alphabet, k=draw.randint(16, 64)))
    first = part()
    while not is_candidate(first):
        first = part()
    if draw.random() < 0.3:
        first = draw.choice(plain)[:4].lower() + "_" + first
    more = [token for _ in range(draw.randint(1, 2)) for token in (".", part())] if draw.random() < 0.3 else []
    return [first, *more]


def _harmless(draw: random.Random, plain: list[str]) -> list[str]:
    """Tokens of a long code that is no secret: words with a number, a name in code, a file or an identifier."""
    words = draw.choices(plain, k=draw.randint(2, 4))
    number = str(draw.randint(10, 2 ** draw.randint(5, 30)))
    return draw.choice([
        ["-".join(words[:2]) + number],
        ["".join(word.capitalize() for word in words)],
        ["/".join(words) + number, ".", words[0]],
        [str(uuid.UUID(int=draw.getrandbits(128)))],
    ])


def vary(examples: Sequence[Example], copies: int, seed: int = 0) -> list[Example]:
    """Examples with their secrets redrawn, and with harmless codes put in their place.

    Labelled secrets tend to share one format and to follow a key's name. Redrawn ones
    use other alphabets, lengths and parts, and half of them stand among plain words, as
    all harmless codes do.
    """
    draw = random.Random(seed)
    varied = list(examples)
    for tokens, tags, traits in examples:
        plain = [t.strip() for t in tokens if t.strip().isalpha() and t.isascii()] or ["item"]
        for secret in (True, False) * (copies if BEGIN in tags else 0):
            among_words = not secret or draw.random() < 0.5
            near = {j for i, tag in enumerate(tags) if tag for j in range(i - 4, i + 3)} if among_words else ()
            new: list[tuple[str, int]] = []
            for i, (token, tag) in enumerate(zip(tokens, tags)):
                if tag == BEGIN:
                    parts = _secret(draw, plain) if secret else _harmless(draw, plain)
                    parts[0] = " " * (among_words or token[0] == " ") + parts[0]
                    new += [(part, (INSIDE if j else BEGIN) if secret else OUTSIDE) for j, part in enumerate(parts)]
                elif tag == OUTSIDE:
                    new.append((" " + draw.choice(plain) if i in near else token, OUTSIDE))
            varied.append(([token for token, _ in new], [tag for _, tag in new], traits))
    return varied


def train(examples: Sequence[Example], rounds: int = 60, rate: float = 0.3, penalty: float = 1e-3) -> SecretTagger:
    """Fit the weights by gradient steps on the log-likelihood of the given tags."""
    numbers: dict[str, int] = {}
    rows = [features(tokens, traits) for tokens, _, traits in examples]
    longest, width = max(map(len, rows)), len(rows[0][0])
    ids = np.zeros((len(rows), longest, width), np.int64)
    gold = np.zeros((len(rows), longest), np.int64)
    real = np.zeros((len(rows), longest), bool)
    limits = np.zeros((len(rows), longest, 3))
    for n, (row, (tokens, tags, _)) in enumerate(zip(rows, examples)):
        ids[n, : len(row)] = [[numbers.setdefault(f, len(numbers) + 1) for f in token] for token in row]
        gold[n, : len(row)], real[n, : len(row)] = tags, True
        limits[n, : len(row)] = _limits(tokens)
        limits[n, len(row) :, 1:] = FORBIDDEN
    weights, steps = np.zeros((len(numbers) + 1, 3)), np.zeros((3, 3))
    steps[OUTSIDE, INSIDE] = FORBIDDEN
    squares, step_squares = np.full(weights.shape, 1e-8), np.full((3, 3), 1e-8)
    target = np.eye(3)[gold]
    before = np.concatenate([np.zeros((len(rows), 1), np.int64), gold[:, :-1]], axis=1)
    seen_steps = np.zeros((3, 3))
    np.add.at(seen_steps, (before[real], gold[real]), 1)
    for _ in range(rounds):
        marginal, pairs = _marginals(weights[ids].sum(axis=2) + limits, steps, real)
        error = (target - marginal) * real[..., None]
        gradient = np.stack(
            [np.bincount(ids.ravel(), np.repeat(error[..., tag].ravel(), width), len(weights)) for tag in range(3)], axis=1
        )
        gradient = gradient / len(rows) - penalty * weights
        gradient[UNSEEN] = 0
        squares += gradient**2
        weights += rate * gradient / np.sqrt(squares)
        step_gradient = (seen_steps - pairs) / len(rows)
        step_gradient[OUTSIDE, INSIDE] = 0
        step_squares += step_gradient**2
        steps += rate * step_gradient / np.sqrt(step_squares)
    return SecretTagger(numbers, weights, steps)


def _marginals(scores: np.ndarray, steps: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities of every token, and expected counts of tag steps."""

    def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
        top = values.max(axis=axis, keepdims=True)
        return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)

    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0] + steps[OUTSIDE]
    for t in range(1, scores.shape[1]):
        forward[:, t] = log_sum(forward[:, t - 1, :, None] + steps, 1) + scores[:, t]
    for t in range(scores.shape[1] - 2, -1, -1):
        backward[:, t] = log_sum(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
    total = log_sum(forward[:, -1], 1)
    marginal = np.exp(forward + backward - total[:, None, None])
    after = (scores + backward)[:, 1:, None, :]
    joint = np.exp(forward[:, :-1, :, None] + steps + after - total[:, None, None, None])
    pairs = (joint * real[:, 1:, None, None]).sum(axis=(0, 1))
    pairs[OUTSIDE] += marginal[:, 0].sum(axis=0)
    return marginal, pairs
