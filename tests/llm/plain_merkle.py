"""In-memory, sort-based reference implementation of the Merkle tree dataset manifest."""

from hashlib import sha256


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for position, proof in enumerate(proofs):
            group_index, offset = divmod(position // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def manifest(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    """Compute the expected manifest for rows of (id, source, language, size, text)."""
    rows_by_lang = {}
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    for row in sorted(sorted_rows, key=lambda row: (row[2] is not None, row[2])):
        rows_by_lang.setdefault(row[2], []).append(row)
    subtrees = {
        lang: tree([*map(leaf_of, lang_rows)], fanout)
        for lang, lang_rows in rows_by_lang.items()
    }
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees.values()], fanout)
    return [
        (
            row[0],
            lang,
            position,
            leaf_of(row),
            subroot,
            root,
            leaf_proofs[position] + subroot_proof,
        )
        for (lang, (subroot, leaf_proofs)), subroot_proof in zip(
            subtrees.items(), subroot_proofs
        )
        for position, row in enumerate(rows_by_lang[lang])
    ]


def build_proofs(rows: list[tuple], candidates_by_id: dict[int, tuple]) -> list[tuple]:
    """Return each row's proof digests and verification result.

    Each proof is verified against the candidate row with the same ID, or the original if none exists.
    """
    results = []
    for doc_id, _, _, leaf, subroot, root, proof in manifest(rows):
        node = leaf_of(candidates_by_id[doc_id]) if doc_id in candidates_by_id else leaf
        for left_siblings, right_siblings in proof:
            node = digest(left_siblings, node, right_siblings)
        results.append(
            (doc_id, leaf, subroot, root, digest(*sum(proof, ())), node, node == root)
        )
    return sorted(results)
