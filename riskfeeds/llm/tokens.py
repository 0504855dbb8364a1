"""Token ids of whole texts, from a tokenizer file that every machine has at one path."""

import os
from array import array
from functools import lru_cache
from unicodedata import normalize

#: How many words' ids an encoder keeps, the first that it meets, and the longest word that it keeps.
KEPT_WORDS = 800_000
LONGEST_KEPT = 64
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space, never joins what white space
    separates, and takes letters and marks apart. A text's ids are then those of its words, one
    after another, so words seen before need no second encoding. Special tokens are not added."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.kept: dict[str, bytes] = {"": b""}
        self.stops = {mark: self._encode([mark])[mark] for mark in ".,"}

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word. Latin letters alone are one unit to the tokenizer, which goes to its model
        directly; other words take the longer way through its rules."""
        found, rest = {}, []
        for word in words:
            low = word if word.isascii() else normalize("NFC", word).lower()
            if low.isalpha() and max(low) < "\u0250" and low == low.lower():
                units = low if low.isascii() else self.as_bytes(low)[0][0]
                found[word] = array("I", [token.id for token in self.model.tokenize(units)]).tobytes()
            else:
                rest.append(word)
        for word, own in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False) if rest else ()):
            found[word] = array("I", own.ids).tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids as unsigned 32-bit integers in the machine's (little-endian) order; none for null."""
        text = text or ""
        if "<|" not in text:  # special tokens are written in lower case only
            text = text.encode().translate(LOWER).decode()
        words = text.replace("\n", " ").split(" ")
        kept = self.kept
        new = set(words).difference(kept)
        if not new:
            return b"".join([kept[word] for word in words])
        stopped = {word for word in new if word[-1] in ".," and word[:-1].lower().isalpha()}
        found = self._encode(list({word[:-1] for word in stopped}.difference(kept) | (new - stopped)))
        for word in stopped:
            found[word] = (found.get(word[:-1]) or kept[word[:-1]]) + self.stops[word[-1]]
        if len(kept) < KEPT_WORDS:
            kept.update((word, ids) for word, ids in found.items() if len(word) <= LONGEST_KEPT)
        return b"".join([found[word] if word in found else kept[word] for word in words])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, kept between its tasks."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def largest_id(path: str) -> int:
    """The largest id that a tokenizer gives."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab().values())
