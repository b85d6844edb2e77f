"""Per-node features for main text extraction: markup, text density, depth, position and siblings.

All features are language-independent.
"""

import numpy as np

from duebook.llm.arrays import lengths_to_offsets
from duebook.llm.dom import Forest
from duebook.llm.markup import ATTRIBUTE_KINDS, KIND_BITS, KINDS

_CONTENT_MASK = KIND_BITS["article"] | KIND_BITS["main"] | KIND_BITS["content_word"]
_BOILERPLATE_MASK = ~_CONTENT_MASK & sum(
    KIND_BITS[kind]
    for kind in (*ATTRIBUTE_KINDS, "nav", "header", "footer", "aside", "form", "hidden")
)
# A container with an input field counts as a form if it has at most this many text runs.
_FORM_RUNS = 4


class TreeAggregator:
    """Vectorized aggregations over the subtree, ancestors and page of every node in a forest."""

    def __init__(self, forest: Forest):
        self.parents = np.array(forest.parents)
        self.ends = np.array(forest.ends)
        self.nodes = np.arange(len(self.ends))
        self._roots = np.array(forest.roots)
        self._page_sizes = self.ends[self._roots] - self._roots
        self.roots = np.repeat(self._roots, self._page_sizes)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by ``mask`` among each node and its ancestors."""
        end_counts = np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that start before each node in its page."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(
            self.parents, values * (self.nodes != self.roots), len(values)
        )

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value in each node's page."""
        return np.repeat(np.maximum.reduceat(values, self._roots), self._page_sizes)

    def siblings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each node's previous and next sibling, or -1 if there is none."""
        next_nodes = np.minimum(self.ends, len(self.ends) - 1)
        has_next = (next_nodes == self.ends) & (
            self.parents[next_nodes] == self.parents
        )
        prev_siblings = np.full(len(next_nodes), -1)
        prev_siblings[next_nodes[has_next]] = self.nodes[has_next]
        return prev_siblings, np.where(has_next, next_nodes, -1)


def compute_node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with one row per feature and one column per node."""
    tree = TreeAggregator(forest)
    kinds = np.array(forest.kinds)
    own_chars = np.array(list(map(len, forest.texts)))
    own_link_chars = np.array(forest.link_chars)
    is_text = own_chars > 0
    own_plain_chars = own_chars - own_link_chars
    chars = tree.below(own_chars)
    plain_chars = tree.below(own_plain_chars)
    run_counts = tree.below(is_text)
    link_density = _safe_ratio(chars - plain_chars, chars)
    page_share = _safe_ratio(plain_chars, plain_chars[tree.roots])
    child_counts = tree.of_children(chars > 0)
    is_small_container = (
        ~is_text & (run_counts <= _FORM_RUNS) & (run_counts < run_counts[tree.roots])
    )
    kinds[is_small_container & (kinds & KIND_BITS["field"] > 0)] |= KIND_BITS["form"]

    is_headline = (kinds & KIND_BITS["headline"] > 0) & is_text & (own_plain_chars > 0)
    is_content = (kinds & _CONTENT_MASK > 0) & (kinds & _BOILERPLATE_MASK == 0)
    headline_counts = tree.below(is_headline)
    # Boilerplate that contains a headline may be just a wrapper, such as a form around the whole page.
    boilerplate_depth = tree.above(
        (kinds & _BOILERPLATE_MASK > 0) & (headline_counts == 0)
    )
    own_content_chars = own_plain_chars * (boilerplate_depth == 0)
    content_chars = tree.below(own_content_chars)
    # Count the characters that a container holds directly or in its child paragraphs.
    body_chars = tree.of_children(own_content_chars * ~is_headline)
    body_chars = tree.of_children(body_chars) + body_chars * (child_counts > 1)
    has_longest_body = (body_chars > 0) & (body_chars == tree.page_maximum(body_chars))
    has_headline_and_body = (headline_counts > 0) & (
        tree.below(own_content_chars * ~is_headline) > 0
    )
    is_article_root = has_headline_and_body & (
        tree.of_children(has_headline_and_body) == 0
    )

    density_features = [
        chars,
        run_counts,
        _safe_ratio(chars, run_counts),
        link_density,
        page_share,
        child_counts,
        headline_counts,
    ]
    density_features += [
        _safe_ratio(content_chars, content_chars[tree.roots]),
        _safe_ratio(body_chars, tree.page_maximum(body_chars)),
    ]
    prev_siblings, next_siblings = tree.siblings()
    features = [
        *(kinds & KIND_BITS[kind] > 0 for kind in KINDS),
        *(tree.above(kinds & KIND_BITS[kind] > 0) > 0 for kind in KINDS),
        *(
            values[nodes]
            for nodes in (tree.nodes, tree.parents)
            for values in density_features
        ),
        *(
            np.append(values, -1)[siblings]
            for siblings in (prev_siblings, next_siblings)
            for values in (chars, link_density, headline_counts)
        ),
        *(
            counts
            for mask in (
                is_content & (boilerplate_depth == 0),
                has_longest_body,
                is_article_root,
            )
            for counts in (
                tree.above(mask),
                tree.below(mask),
                tree.below(mask)[tree.roots],
            )
        ),
        is_text,
        boilerplate_depth,
        kinds & _BOILERPLATE_MASK > 0,
        tree.above(link_density > 0.5),
        tree.above(~is_text),
        _safe_ratio(chars, tree.ends - tree.nodes),
        _safe_ratio(chars, chars[tree.parents]),
        _safe_ratio(tree.before(own_chars), chars[tree.roots]),
        tree.before(is_headline),
        headline_counts[tree.roots],
    ]
    return np.array(features, np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
