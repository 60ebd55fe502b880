"""Token ids of whole texts, with each distinct word encoded once.

Both supported vocabularies split a text into pieces that never reach over a
change from white space to a word, so the ids of a text are the ids of its
words in a row. Encoding a word once per batch of texts and keeping the ids of
earlier words is several times faster than encoding every text; texts with
runs of white space or rare control characters are encoded whole.
"""

from __future__ import annotations

import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 0
KEPT_WORDS = 400_000
#: Text encoded at once; words that repeat within it are looked up once.
ENCODED_BYTES = 3_000_000
#: Runs of white space, a space at the end, and characters that libraries do not agree to call white space.
UNUSUAL = r"\s\s| $|[\x{02}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

#: A comma or full stop behind another sign or a space belongs to one piece with it.
SIGN_RUN = r"[^\s\p{L}\p{N}][.,]| [.,]"
#: Marks a word that follows the one before it without white space.
JOINED = "\x02"
#: Letters before this character (Latin, Greek, Cyrillic and Armenian) never combine with
#: their neighbours, as those of some later scripts do.
PLAIN_END = 0x590


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or, without one, in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes arrays of texts with one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # A vocabulary that drops white space has no ids for it.
        self.keeps_space = bool(self.tokenizer.encode("\n", add_special_tokens=False).ids)
        # A frequent sign that separates words encoded together.
        self.mark = "|" if not self.keeps_space else " |"
        self.mark_id = self.tokenizer.encode(self.mark, add_special_tokens=False).ids[0]
        # What the model reads for each plain letter.
        self.letters = {} if self.keeps_space else self.plain_letters()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def plain_letters(self) -> dict[int, str]:
        """Letters that the vocabulary never splits from others, with what the
        model reads for them: the bytes of their lower case, each as a character."""
        letters = {}
        for code in range(PLAIN_END):
            # Inside a word and at its end, as some letters change there.
            word = self.tokenizer.normalizer.normalize_str(2 * f"a{chr(code)}")
            pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
            half = pieces[0][:len(pieces[0]) // 2]
            if pieces == [2 * half] and half[0] == "a":
                letters[code] = half[1:]
        return letters

    def lettered(self, words: list[str]) -> dict[str, bytes]:
        """Ids of the words that have only plain letters. They go straight to
        the model, which saves the search for places to split them."""
        plain, tokenize = frozenset(map(chr, self.letters)), self.tokenizer.model.tokenize
        return {w: array("I", [t.id for t in tokenize(w.translate(self.letters))]).tobytes() for w in words if w and plain.issuperset(w)}

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def together(self, words: list[str]) -> list[bytes]:
        """Ids of words without the mark, from one call for all of them."""
        between = self.mark if self.keeps_space else f" {self.mark} "
        ids = np.array(self.tokenizer.encode(between.join(words), add_special_tokens=False).ids, "<u4")
        cuts = (4 * np.flatnonzero(ids == self.mark_id)).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(raw)], strict=True)]

    def spaced(self, word: str) -> str:
        """A word with the white space that belongs to it."""
        if not self.keeps_space or not word or word[0] == "\n":
            return word
        return word[1:] if word[0] == JOINED else " " + word

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of each distinct word. Words of the last KEPT_WORDS or more are
        remembered; older ones are forgotten unless they come up again."""
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        ids = list(map(known.get, words))
        new = [w for w, i in zip(words, ids, strict=True) if i is None]
        if not new:
            return ids
        if older:
            known.update((w, older[w]) for w in new if w in older)
            new = [w for w in new if w not in known]
        if self.letters:
            known.update(self.lettered(new))
            new = [w for w in new if w not in known]
        # Apart go words with the mark's sign and, where words carry their white space, those without any.
        apart = [w for w in new if "|" in w or (self.keeps_space and w[:1] == JOINED)]
        if apart:
            known.update(zip(apart, self.whole(list(map(self.spaced, apart))), strict=True))
        plain = [w for w in new if w not in known] if apart else new
        for a in range(0, len(plain), 10_000):
            known.update(zip(plain[a:a + 10_000], self.together(list(map(self.spaced, plain[a:a + 10_000]))), strict=True))
        return [known[w] if i is None else i for w, i in zip(words, ids, strict=True)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, with END_ID after the last; a null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, UNUSUAL).to_numpy(zero_copy_only=False)
        usual = pc.if_else(pa.array(odd), "", texts)
        # Commas and full stops become words of their own, so that fewer words differ.
        parted = usual
        for sign in (",", "."):
            parted = pc.replace_substring(parted, sign, f" {JOINED if self.keeps_space else ''}{sign}")
        usual = pc.if_else(pc.match_substring_regex(usual, SIGN_RUN), usual, parted)
        if self.keeps_space:
            # A line break marks its own word; a space belongs to the word behind it. The first
            # word gets a line break too, whose single id is dropped again.
            lines = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), usual, pa.scalar("\n", pa.large_string()))
            split = pc.split_pattern(pc.replace_substring(lines, "\n", " \n"), " ")
        else:
            split = pc.utf8_split_whitespace(pc.ascii_lower(usual))
        coded = split.values.dictionary_encode()
        ids = self.words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        flat = np.frombuffer(b"".join(ids), "<u4")
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begin = np.cumsum(size) - size
        word = coded.indices.to_numpy()
        sizes, first = size[word], np.asarray(split.offsets)
        total = np.concatenate(([0], np.cumsum(sizes)))
        tokens = flat[np.repeat(begin[word] - total[:-1], sizes) + np.arange(total[-1])]
        cut = total[first - first[0]]
        rest = iter(self.whole(texts.filter(pa.array(odd)).to_pylist()) if odd.any() else ())
        end = np.array([END_ID], "<u4")
        return [np.concatenate((np.frombuffer(next(rest), "<u4") if o else tokens[a + self.keeps_space:b], end))
                for a, b, o in zip(cut[:-1].tolist(), cut[1:].tolist(), odd.tolist(), strict=True)]


@cache
def encoder(path: str) -> TextEncoder:
    """The encoder of ``path``, kept with its words for the life of a worker."""
    return TextEncoder(path)
