"""Pure-Python reference implementations of the operators. They take (id, text) rows; most return one result per row."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return (text or "").encode().lower().decode()


def shingle_set(text, width=5):
    words = split(lowered(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def distinct_sorted_by_id(rows):
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0], row[1] or ""))


def line_dedup(rows, min_docs, min_length=1, keep_first=False):
    def normalize(line):
        return lowered(line.strip(" \t\n\v\f\r"))

    lines_by_row = {
        row: (row[1] or "").split("\n") for row in distinct_sorted_by_id(rows)
    }
    doc_counts = Counter(
        line_key
        for lines in lines_by_row.values()
        for line_key in set(map(normalize, lines))
    )
    results, seen = {}, set()
    for row, doc_lines in lines_by_row.items():
        retained_lines = []
        for line in doc_lines:
            if (
                doc_counts[normalize(line)] < min_docs
                or len(normalize(line)) < min_length
                or keep_first
                and normalize(line) not in seen
            ):
                retained_lines.append(line)
            seen.add(normalize(line))
        results[row] = (
            row[0],
            "\n".join(retained_lines),
            len(doc_lines),
            len(doc_lines) - len(retained_lines),
        )
    return [results[row] for row in rows]


def substring_dedup(rows, window_size):
    results, seen = {}, set()
    for row in distinct_sorted_by_id(rows):
        words, removed_positions = split(row[1]), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[row] = (
            row[0],
            " ".join(retained_words),
            len(words),
            len(removed_positions),
        )
    return [results[row] for row in rows]


def suffix_dedup(rows, length):
    bytes_by_row = {row: (row[1] or "").encode() for row in rows}
    counts = Counter(
        hash(data[offset : offset + length])
        for data in bytes_by_row.values()
        for offset in range(len(data) - length + 1)
    )
    results = []
    for row in rows:
        data, span_end, duplicate_mask = bytes_by_row[row], 0, []
        for offset in range(len(data)):
            if (
                offset + length <= len(data)
                and counts[hash(data[offset : offset + length])] > 1
            ):
                span_end = offset + length
            duplicate_mask.append(offset < span_end)
        retained_bytes = bytes(
            value
            for value, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                row[0],
                len(data),
                sum(duplicate_mask),
                sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask)),
                retained_bytes,
            )
        )
    return results


def near_dedup(rows, threshold_percent):
    sorted_rows = distinct_sorted_by_id(rows)
    shingle_sets, roots = [shingle_set(text) for _, text in sorted_rows], list(
        range(len(sorted_rows))
    )
    for i, j in combinations(range(len(sorted_rows)), 2):
        if roots[i] != roots[j] and shingle_sets[i]:
            if 100 * len(shingle_sets[i] & shingle_sets[j]) >= threshold_percent * len(
                shingle_sets[i] | shingle_sets[j]
            ):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots = [min_root if root == max_root else root for root in roots]
    results = {
        row: (row[0], len(shingles), sorted_rows[root][0], sorted_rows[root] == row)
        for row, shingles, root in zip(sorted_rows, shingle_sets, roots, strict=True)
    }
    return [results[row] for row in rows]


def contamination(rows, items, threshold=0.8):
    overlaps, cached_shingle_set = [], cache(shingle_set)
    for item_id, item_text in set(items):
        if width := min(len(split(item_text)), 5):
            item_shingles = cached_shingle_set(item_text, width)
            overlaps += [
                (
                    doc_id,
                    item_id,
                    len(item_shingles & cached_shingle_set(text, width)),
                    len(item_shingles),
                )
                for doc_id, text in rows
            ]
    return [
        (*ids, n_shared, n_shingles)
        for *ids, n_shared, n_shingles in overlaps
        if n_shared / n_shingles >= threshold
    ]


class KatzReferenceModel:
    """Reference Katz backoff model, stored in dictionaries keyed by word tuples."""

    START, END, UNKNOWN = " start", " end", " unknown"

    def __init__(self, texts, order, singletons_up_to):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.tokens(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][word] += 1
        count_of_counts = Counter(
            (len(context), count)
            for context, word_counts in self.followers.items()
            for count in word_counts.values()
        )
        self.discounted = {
            context: {
                word: self.good_turing(
                    count,
                    lambda frequency, context_length=len(context): count_of_counts[
                        context_length, frequency
                    ],
                )
                for word, count in word_counts.items()
                if count > 1 or len(context) < singletons_up_to
            }
            for context, word_counts in self.followers.items()
        }
        self.total_and_weight = cache(self.total_and_weight)

    def tokens(self, text):
        words = [self.START, *split(lowered(text)), self.END]
        return [
            (tuple(words[max(i - self.order + 1, 0) : i]), words[i])
            for i in range(1, len(words))
        ]

    @staticmethod
    def good_turing(count, count_of_counts):
        if count > 5 or 6 * count_of_counts(6) >= count_of_counts(1):
            return count
        cutoff_correction = 6 * count_of_counts(6) / count_of_counts(1)
        discount = (
            (count + 1) * count_of_counts(count + 1) / (count * count_of_counts(count))
            - cutoff_correction
        ) / (1 - cutoff_correction)
        return count * discount if 0 < discount <= 1 else count

    def total_and_weight(self, context):
        discounted_counts = self.discounted.get(context, {})
        total = self.followers[context].total()
        discounted_total = sum(discounted_counts.values())
        total += discounted_total >= total
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in discounted_counts)
            if context
            else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def probability(self, context, word):
        total, backoff_weight = self.total_and_weight(context)
        if word in self.discounted.get(context, {}):
            return self.discounted[context][word] / total
        return backoff_weight * (self.probability(context[1:], word) if context else 1)

    def scores(self, rows):
        unigram_counts = self.followers[()]
        add_one_total = unigram_counts.total() + len(unigram_counts) + 1
        results = []
        for doc_id, text in rows:
            tokens = self.tokens(text)
            baseline_score = sum(
                math.log10((unigram_counts[word] + 1) / add_one_total)
                for _, word in tokens
            )
            score = sum(math.log10(self.probability(*token)) for token in tokens)
            results.append(
                (
                    doc_id,
                    len(tokens),
                    sum(word in unigram_counts for _, word in tokens),
                    baseline_score,
                    score,
                )
            )
        return results
