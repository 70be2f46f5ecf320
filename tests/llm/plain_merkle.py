"""Pure-Python reference implementation of the Merkle manifest over (doc_id, source, lang, n_chars, text) rows."""

import hashlib
from itertools import groupby


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_tree(digests, fan_in):
    """Return the Merkle root and each digest's inclusion proof, as a (left siblings, right siblings) pair per level."""
    proofs, leaves_per_node = [[] for _ in digests], 1
    while len(digests) > 1:
        groups = [
            digests[start : start + fan_in] for start in range(0, len(digests), fan_in)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // leaves_per_node, fan_in)
            proof.append(
                (groups[group_index][:position], groups[group_index][position + 1 :])
            )
        digests, leaves_per_node = [
            sha256(*group) for group in groups
        ], leaves_per_node * fan_in
    return digests[0], proofs


def compute_root_from_proof(digest, proof):
    for left, right in proof:
        digest = sha256(*left, digest, *right)
    return digest


def entries(rows, fan_in=3):
    """Return (doc_id, source, leaf, subroot, root, proof) manifest entries in leaf order."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is None,
            row[0] or 0,
            leaf(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_tree([leaf(row) for row in source_rows], fan_in)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], fan_in)
    return [
        (*row[:2], leaf(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(source_rows, proofs, strict=True)
    ]
