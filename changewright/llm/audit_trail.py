"""Edit sequences with shared prefixes, used for tie-breaking in dynamic programming.

Copying a string for each candidate would take quadratic time. Instead, a trail is a persistent
linked list: it stores its last edit and a pointer to its parent, so extending it neither copies nor
mutates it. It also stores pointers to its ancestors 2, 4, 8, ... edits back (binary lifting) and a
rolling hash of all its edits. Two trails are compared at the end of their longest common prefix,
which is found by binary search over those hashes.
"""

from __future__ import annotations

HASH_BASE = 1_000_003
HASH_MODULUS = 2**61 - 1


class AuditTrail:
    """A lexicographically ordered edit sequence. Starts empty; `then` returns an extended trail."""

    __slots__ = ("ancestors", "edit", "hash", "length")

    def __init__(self) -> None:
        self.edit, self.length, self.hash = "", 0, 0
        self.ancestors: list[AuditTrail] = []

    def then(self, edit: str) -> AuditTrail:
        child = AuditTrail()
        child.edit, child.length = edit, self.length + 1
        child.hash = (self.hash * HASH_BASE + ord(edit)) % HASH_MODULUS
        child.ancestors.append(self)
        for level in range(child.length.bit_length() - 1):
            child.ancestors.append(child.ancestors[level].ancestors[level])
        return child

    def prefix(self, length: int) -> AuditTrail:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: AuditTrail) -> bool:
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if level < len(left.ancestors):
                left_ancestor = left.ancestors[level]
                right_ancestor = right.ancestors[level]
                if left_ancestor.hash != right_ancestor.hash:
                    left, right = left_ancestor, right_ancestor

        # The hashes indicate that the first difference is here. A shared parent confirms it in one
        # step; after a hash collision, the loop continues back to the actual first difference.
        is_less = self.length < other.length
        while left is not right and left.length:
            if left.edit != right.edit:
                is_less = left.edit < right.edit
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def __str__(self) -> str:
        edits, node = [], self
        while node.length:
            edits.append(node.edit)
            node = node.ancestors[0]
        return "".join(reversed(edits))
