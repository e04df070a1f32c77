"""Loading public tokenizer files: read once where the job starts, opened once per Python worker."""

from __future__ import annotations

import base64
import json
import os
from array import array
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from limnoflow.llm.texts import WordEncoder, take_runs

#: How byte-level vocabularies of this family cut a text into pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Merge ranks of a file with a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def json_encoder(content: bytes) -> WordEncoder:
    """Ids as the ``tokenizers`` library gives them for a .json file, without added special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())

    def encode(units: list[str]) -> list[bytes]:
        out = []
        for k in range(0, len(units), 20_000):
            found = tokenizer.encode_batch_fast(units[k : k + 20_000], add_special_tokens=False)
            out += [np.array(x.ids, "<u4").tobytes() for x in found]
        return out

    return WordEncoder(encode)


#: Lower-case letters that normalising leaves as they are.
PLAIN_WORD = "^[a-zß-öø-ÿ]+$"
#: Punctuation without quotes, which start pieces such as 's, and without the characters of special tokens.
MARKS = r'!"#$%&()*+,-./:;=?@[\]^_`{}~'
#: Punctuation after a digit, or after a letter that stays one letter when it is normalised.
CLOSED_WORD = r'[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ][!-&(-;=?-`{}~]+$'


def strings(values: pa.Array) -> list[str]:
    """The values as a list; much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class BareWordEncoder:
    """The ids of ``json_encoder`` for a vocabulary that drops white space and case and marks the ends of words.

    Such a vocabulary ends a piece at white space, and between a letter or
    digit and punctuation.  So a word is encoded once for all sentence starts
    and ends it stands at.  Some letters become a letter and a mark when they
    are normalised; such a mark joins the punctuation after it, so they stay
    together.  Beyond ``limit`` words, only those that came up again are
    remembered.
    """

    def __init__(self, content: bytes, limit: int = 500_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.any_word, self.limit = json_encoder(content).encode, limit
        model = Tokenizer.from_str(content.decode()).model
        # plain words need no normalising, so many go through the model as one text
        self.plain = Tokenizer(model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.plain.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith(model.end_of_word_suffix)]] = True
        self.known, self.ids, self.offsets, self.again = {}, np.empty(0, np.uint32), np.zeros(1, np.int64), np.empty(0, bool)

    def forget(self) -> None:
        """Drop the words that did not come up again."""
        words, kept = list(self.known), np.flatnonzero(self.again)
        self.known = {words[k]: n for n, k in enumerate(kept)}
        self.ids, starts = take_runs(self.ids, self.offsets, kept)
        self.offsets, self.again = starts.astype(np.int64), np.zeros(len(kept), bool)

    def add(self, words: list[str]) -> None:
        """Encode words that are not known yet."""
        plain = pc.match_substring_regex(pa.array(words, pa.string()), PLAIN_WORD).to_numpy(zero_copy_only=False)
        some = [w for w, is_plain in zip(words, plain, strict=True) if is_plain]
        rest = [w for w, is_plain in zip(words, plain, strict=True) if not is_plain]
        runs = [np.array(self.plain.encode_batch_fast([" ".join(some[k : k + 1000])])[0].ids, np.uint32) for k in range(0, len(some), 1000)]
        ids = np.concatenate([self.ids, *runs])
        ends = len(self.ids) + np.flatnonzero(self.is_end[ids[len(self.ids) :]]) + 1
        found = self.any_word(rest)
        self.known.update(zip([*some, *rest], range(len(self.known), len(self.known) + len(words)), strict=True))
        self.offsets = np.concatenate([self.offsets, ends, len(ids) + np.cumsum([len(x) // 4 for x in found], dtype=np.int64)])
        self.ids = np.concatenate([ids, np.frombuffer(b"".join(found), "<u4")])

    def codes(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word lie; the words are distinct."""
        if len(self.known) > self.limit or len(self.ids) > 8 * self.limit:
            self.forget()
        codes = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(codes < 0)
        self.again[codes[codes >= 0]] = True
        if len(new):
            added = [words[k] for k in new]
            self.add(added)
            self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
            codes[new] = np.fromiter(map(self.known.__getitem__, added), np.int64, len(new))
        return codes

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text starts in it."""
        parts = pc.ascii_split_whitespace(texts)
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))]).astype(np.int64)
        places = parts.flatten().dictionary_encode()
        units = places.dictionary
        closed = pc.match_substring_regex(units, CLOSED_WORD)
        whole = units.filter(closed)
        bare = pc.ascii_rtrim(whole, characters=MARKS)
        after = pa.array([u[len(w) :] for u, w in zip(strings(whole), strings(bare), strict=True)], pa.string())
        words, marks = pc.replace_with_mask(units, closed, bare), pc.replace_with_mask(pa.repeat("", len(units)), closed, after)
        words = pc.if_else(pc.match_substring_regex(words, "^[0-9A-Za-zÀ-ÖØ-öø-ÿ]+$"), pc.utf8_lower(words), words)
        # each unit is a word and the marks after it, which may be empty
        both = pa.concat_arrays([words, marks]).dictionary_encode()
        codes = self.codes(strings(both.dictionary))[both.indices.to_numpy()].reshape(2, -1)
        ids, at = take_runs(self.ids, self.offsets, codes.T.ravel())
        ids, at = take_runs(ids, at[::2], places.indices.to_numpy())
        return ids, at[starts]


@lru_cache(maxsize=2)
def bare_word_encoder(content: bytes) -> BareWordEncoder:
    return BareWordEncoder(content)


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 byte values: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_json_encoder(content: bytes) -> WordEncoder:
    """The same ids as ``json_encoder`` for a byte-level .json file, at a fraction of its time.

    The vocabulary's ids are its merge ranks, so ``tiktoken`` merges it alike.
    Texts that hold one of the file's added tokens go through ``tokenizers``.
    """
    import tiktoken

    file = json.loads(content)
    letters = byte_letters()
    added = [t["content"] for t in file["added_tokens"]]
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in file["model"]["vocab"].items() if t not in added}
    merges = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(units: list[str]) -> list[bytes]:
        one = merges.encode_ordinary
        out = [array("I", one(u)).tobytes() for u in units]
        for k, unit in enumerate(units):
            if any(t in unit for t in added):
                out[k] = json_encoder(content).encode([unit])[0]
        return out

    return WordEncoder(encode)
