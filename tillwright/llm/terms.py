"""Term extraction for text similarity: words, plus stems that occur in multiple word forms.

Individual forms of an inflected word may be too rare to learn from. The stem is more frequent and also covers
forms unseen in training. A single prefix match is weak evidence, so a stem needs at least two distinct forms in a text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwright.llm.batches import split_words, lookup_word_ids

# Prefix truncation is a language-independent form of stemming (McNamee et al., 2009).
_STEM_CHARACTERS = 5
_MIN_WORD_FORMS = 2


class Terms:
    """Terms extracted from non-null texts. Words are lowercased runs of letters and digits in any script."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "
            )
        )
        encoded = words.values.dictionary_encode()
        self.text = words.text
        self.form = encoded.indices.to_numpy()
        self.forms = encoded.dictionary
        # Stems get a trailing hyphen so that they cannot collide with words, which never contain one.
        prefixes = pc.utf8_slice_codeunits(
            self.forms.cast(pa.string()), 0, _STEM_CHARACTERS
        )
        self.stems = pc.binary_join_element_wise(prefixes, "", "-").cast(pa.binary())

    def vocabulary(self) -> pa.Array:
        """Return the distinct words and stems in the texts."""
        return pa.concat_arrays([self.forms, self.stems.unique()])

    def counts(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (text index, term id, count) arrays, counting occurrences for words and distinct forms for stems."""
        word_ids, stem_ids = (
            lookup_word_ids(terms, vocabulary) for terms in (self.forms, self.stems)
        )
        in_vocabulary = ((word_ids >= 0) | (stem_ids >= 0))[self.form]
        text_idx, form_idx, word_counts = _count_pairs(
            self.text[in_vocabulary], self.form[in_vocabulary]
        )
        word_ids = word_ids[form_idx]
        stem_ids = stem_ids[form_idx]
        stem_text_idx, stem_ids, form_counts = _count_pairs(
            text_idx[stem_ids >= 0], stem_ids[stem_ids >= 0]
        )

        text_idx = np.append(text_idx, stem_text_idx)
        term_ids = np.append(word_ids, stem_ids)
        counts = np.append(word_counts, form_counts)
        selected = np.flatnonzero(
            np.append(word_ids >= 0, form_counts >= _MIN_WORD_FORMS)
        )
        selected = selected[np.lexsort((term_ids[selected], text_idx[selected]))]
        return text_idx[selected], term_ids[selected], counts[selected]


def _count_pairs(
    text_idx: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, term id) pairs and their counts."""
    pairs, counts = np.unique((text_idx << 32) + term_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
