"""Unoptimized Python reference implementations of the corpus operators."""

import math
import re
from collections import Counter

import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measures(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def bitwise_majority(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    return bitwise_majority(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    )


def leaks(
    texts: list[list[str]], items: list[list[str]], threshold: float
) -> list[list[tuple]]:
    """For each text, return (item index, similarity, start, length) of each item's best window meeting the threshold."""

    def count_shingles(words: list[str]) -> Counter:
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def sum_tf_idf(counts: Counter) -> float:
        return sum(
            n * math.log1p(len(items) / doc_freq[shingle])
            for shingle, n in counts.items()
        )

    item_shingles = list(map(count_shingles, items))
    doc_freq = Counter(shingle for counts in item_shingles for shingle in counts)
    matches = [[] for _ in texts]
    for words, text_shingles, text_matches in zip(
        texts, map(count_shingles, texts), matches
    ):
        for item_index, (item, counts) in enumerate(zip(items, item_shingles)):
            if not text_shingles.keys().isdisjoint(counts):
                windows = [
                    words[i : i + len(item)]
                    for i in range(max(len(words) - len(item), 0) + 1)
                ]
                scores = [
                    round(
                        sum_tf_idf(counts & count_shingles(window))
                        / sum_tf_idf(counts),
                        12,
                    )
                    for window in windows
                ]
                if (best_score := max(scores)) >= threshold:
                    text_matches.append(
                        (
                            item_index,
                            best_score,
                            scores.index(best_score),
                            len(windows[0]),
                        )
                    )
    return matches


def find_connected_components(
    fingerprints: list[int], radius: int
) -> dict[int, frozenset[int]]:
    """Map each unsigned fingerprint to its connected component, linking pairs within Hamming distance ``radius``."""
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other for other in unvisited if (node ^ other).bit_count() <= radius
            }
            unvisited -= neighbors
            component += neighbors
        components |= dict.fromkeys(component, frozenset(component))
    return components


def allocate_budget(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds ``max_epochs``."""
    capped = {}
    while True:
        active_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: weight and remaining * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in active_weights
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    """Encode each full text directly with the tokenizer's native library."""
    inputs = [text or "" for text in texts]
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(inputs)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            inputs, add_special_tokens=False
        )
    ]
