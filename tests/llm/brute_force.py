"""Brute-force reference implementations of the corpus operators in plain Python."""

from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpora import id_order, lowered, split_words


def find_duplicate_items(rows, window):
    """Return a mask per `(doc_id, items)` row, flagging items in any window that also occurs under a smaller id."""
    first_doc_ids = {}
    for doc_id, items in sorted(rows, key=lambda row: id_order(row[0])):
        for start in range(len(items) - window + 1):
            first_doc_ids.setdefault(items[start : start + window], doc_id)
    masks = []
    for doc_id, items in rows:
        mask = [False] * len(items)
        for start in range(len(items) - window + 1):
            if first_doc_ids[items[start : start + window]] != doc_id:
                mask[start : start + window] = [True] * window
        masks.append(mask)
    return masks


def remove_duplicate_spans(rows, window, join):
    """Remove duplicate spans and return a multiset of `(doc_id, size, n_removed, spans, text)` rows."""
    result = Counter()
    for (doc_id, items), mask in zip(rows, find_duplicate_items(rows, window)):
        boundaries = [
            i for i, (a, b) in enumerate(zip([False, *mask], [*mask, False])) if a != b
        ]
        deduplicated = join(
            item for item, is_duplicate in zip(items, mask) if not is_duplicate
        )
        result[
            doc_id,
            len(items),
            sum(mask),
            tuple(zip(boundaries[::2], boundaries[1::2])),
            deduplicated,
        ] += 1
    return result


def shingles(text, width):
    words = split_words(lowered(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_near_duplicate_groups(rows, width):
    """Return `(doc_id, n_shingles, component_id)` per row, linking all pairs with Jaccard similarity >= 0.8."""
    sets = [shingles(row[1], width) for row in rows]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    labels = list(range(len(rows)))
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if labels[a] != labels[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(
            sets[a] | sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids = defaultdict(list)
    for row, label in zip(rows, labels):
        ids[label].append(row[0])
    return [
        (row[0], len(s), min(ids[label], key=id_order))
        for row, s, label in zip(rows, sets, labels)
    ]


def compute_quality_counts(text):
    """Return `(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)` for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_mix_targets(sizes, weights, total, max_copies):
    """Allocate `total` across sources by weight, redistributing the excess until no source exceeds its cap."""
    caps, capped = {source: max_copies * size for source, size in sizes.items()}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (total - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            source: caps[source]
            for source in uncapped
            if scale * uncapped[source] > caps[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped
