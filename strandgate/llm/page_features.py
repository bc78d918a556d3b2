"""DOM node features for the content model: markup, position, and text length.

No tag or attribute name classifies a node by itself. Each is a feature that the node's descendants
inherit, and the model weighs it against the node's position.
"""

import numpy as np

from strandgate.llm.dom import TEXT_TAG, Names, Node

# Tags, and keywords in class, id and role attributes, that sites use to mark page sections.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_WORDS = (
    """ad ads adv advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    disclaimer discussion disqus foot footer gdpr header legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar
    widget""".split()
)
_LANDMARK_TAGS = frozenset(("article", "main"))
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_PROSE_TAGS = _HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody th thead tr ul".split()
)

# Scoring for the densest container: the weight of text inside boilerplate, and the bonus,
# in characters, for an article element.
_BOILERPLATE_WEIGHT = 0.02
_ARTICLE_WEIGHT = 200


def _name_flags(names: Names) -> np.ndarray:
    """Return flags for a boilerplate prefix, a content name, and then each boilerplate keyword."""
    words = {word for name in names for word in name}
    others = {
        word
        for name in names
        if set(name).isdisjoint(BOILERPLATE_WORDS)
        for word in name
    }
    has_prefix = any(name[0] in BOILERPLATE_WORDS for name in names)
    content_words = others & _CONTENT_WORDS
    return np.array(
        [
            has_prefix,
            bool(content_words),
            *(word in words for word in BOILERPLATE_WORDS),
        ]
    )


class Page:
    """A page's DOM nodes and the flags derived from their markup, one array entry per node."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self._parents = [node.parent for node in nodes]
        # Nodes are in document order, so each subtree is a contiguous range.
        ends = list(range(1, len(nodes) + 1))
        for index in range(len(nodes) - 1, 0, -1):
            ends[self._parents[index]] = max(ends[self._parents[index]], ends[index])
        self._ends = np.array(ends)
        self.is_text, self._is_landmark = self._tagged({TEXT_TAG}), self._tagged(
            _LANDMARK_TAGS
        )
        self.in_landmark = self.within(self._is_landmark)
        self._is_title = self._tagged({"h1"})
        self._holds_title = self.from_below(self._is_title) > 0

        flags_by_names = {
            names: _name_flags(names) for names in {node.names for node in nodes}
        }
        flags = np.array([flags_by_names[node.names] for node in nodes])
        is_header = (
            self._tagged({"header"}) | flags[:, 2 + BOILERPLATE_WORDS.index("header")]
        )
        is_headline = is_header & self.in_landmark & self._holds_title
        flags[is_headline | self._tagged({"html", "body"})] = False
        (self._name_leads, self._is_named_content), self._words = (
            flags[:, :2].T,
            flags[:, 2:],
        )
        self.is_tagged_furniture = self._tagged(BOILERPLATE_TAGS) & ~is_headline
        self.is_named_furniture = self._words.any(axis=1)

    def from_above(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged ancestors, including the node itself, per column."""
        rows, *columns = np.nonzero(flags)
        deltas = np.zeros((len(flags) + 1, *flags.shape[1:]), np.int32)
        deltas[:-1] = flags
        np.subtract.at(deltas, (self._ends[rows], *columns), 1)
        return deltas.cumsum(axis=0)[:-1]

    def within(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        return self.from_above(flags) > 0

    def from_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, values.cumsum())
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def tree(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features, parent and depth of each node.

        An element with no text, or with the same text as its parent, carries no signal however
        deeply it is nested. Its features are zeroed and its children are attached to its parent.
        """
        own_chars = np.array([len(node.text) for node in self.nodes])
        chars = self.from_below(own_chars)
        parents = list(self._parents)
        depths = [0]
        is_marked = self.is_text | self.is_tagged_furniture | self.is_named_furniture
        is_redundant = (chars == 0) | (chars == chars[parents]) & ~is_marked
        is_redundant[0] = False
        for index, parent in enumerate(self._parents[1:], 1):
            if is_redundant[parent]:
                parents[index] = parents[parent]
            depths.append(depths[parents[index]] + 1)
        features = self._features(own_chars, chars) * ~is_redundant[:, None]
        return features, np.array(parents), np.array(depths)

    def _features(self, own_chars: np.ndarray, chars: np.ndarray) -> np.ndarray:
        own_link_chars = np.array([node.link_chars for node in self.nodes])
        link_chars = self.from_below(own_link_chars)
        is_article = self._tagged({"article"})
        link_density = link_chars / np.maximum(chars, 1)
        is_prose = self._tagged(_PROSE_TAGS)
        direct_chars = self._direct_chars(
            own_chars - own_link_chars, is_prose | self.is_text
        )

        main_index = self._densest_container(
            direct_chars * ~(is_prose | self.is_text), is_article
        )
        is_main = np.arange(len(self.nodes)) == main_index
        contains_main = self.from_below(is_main) > 0
        # A form may wrap the whole page, and an article's wrappers may be named for other content.
        is_tagged = self.is_tagged_furniture & ~(
            contains_main & self._tagged({"form"}) & ~is_main
        )
        is_named = self.is_named_furniture & (
            ~contains_main | self._is_doubted & self._name_leads
        )
        has_heading = np.append(self._tagged(_HEADINGS)[1:], False) | self._tagged(
            {"section"}
        )
        is_article_section = is_named & has_heading & (direct_chars > 0.6 * chars)
        is_article_section &= self.within(is_main | is_article & contains_main)
        is_title = self._holds_title | self.within(self._is_title)
        inherited_flags = [
            is_tagged,
            is_named,
            is_named & ~is_article_section,
            is_main,
            self._like(main_index) & ~is_main,
            is_article & contains_main,
            is_article & ~contains_main,
            self._is_landmark,
            self._is_named_content,
            is_prose,
            self._is_title,
            self._words & is_article_section[:, None],
        ]
        return np.column_stack(
            [
                np.ones(len(self.nodes)),
                self.is_text,
                contains_main,
                self._holds_title & ~contains_main,
                self.within(np.column_stack(inherited_flags)),
                link_density * ~contains_main,
                (link_density > 0.7) & ~contains_main & ~is_title,
                np.minimum(np.log1p(chars - link_chars) / 6, 1),
            ]
        ).astype(np.float32)

    @property
    def _is_doubted(self) -> np.ndarray:
        """Whether a node is marked as boilerplate and has no content name, tag or title."""
        has_title = self._holds_title & ~self._name_leads
        has_content_signal = self._is_named_content | self._is_landmark | has_title
        return self.is_tagged_furniture | self.is_named_furniture & ~has_content_signal

    def _direct_chars(self, own_chars: np.ndarray, is_prose: np.ndarray) -> np.ndarray:
        """Count the characters in each element's own paragraphs, lists and tables."""
        sums = own_chars.tolist()
        for index in reversed(np.flatnonzero(is_prose & ~self._is_doubted).tolist()):
            sums[self._parents[index]] += sums[index]
        return np.array(sums)

    def _densest_container(
        self, direct_chars: np.ndarray, is_article: np.ndarray
    ) -> int:
        penalty = _BOILERPLATE_WEIGHT ** self.from_above(self._is_doubted)
        boost = np.where(self.in_landmark, 4, 1) * np.where(
            self._is_named_content, 2, 1
        )
        return int(
            ((direct_chars + _ARTICLE_WEIGHT * is_article) * penalty * boost).argmax()
        )

    def _like(self, index: int) -> np.ndarray:
        """Flag a node's siblings with the same tag and names, such as the parts of one article."""
        target = self.nodes[index]
        key = (target.parent, target.tag, target.names)
        return np.array(
            [(node.parent, node.tag, node.names) == key for node in self.nodes]
        ) & (bool(target.names) or target.tag == "section")

    def _tagged(self, tags: set[str]) -> np.ndarray:
        return np.array([node.tag in tags for node in self.nodes])
