"""Per-node features for the content model: tag, class and ID names, text and page position."""

from collections.abc import Iterable, Iterator
from operator import attrgetter

import numpy as np

from scoopflow.llm.page_names import HINTS, hints_of, tokenize_names
from scoopflow.llm.page_tree import NODE_KINDS, parse_page
from scoopflow.llm.tree_model import Forest

# Hint groups that have an equivalent semantic HTML element.
_HINT_TO_KIND = {
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_FLOW_KINDS = ("text", "insert", "paragraph", "title", "heading", "inset")

# Phrases typical of notices, ads and comment threads.
_BOILERPLATE_PHRASES = (
    *(
        "©",
        "rights reserved",
        "cookie",
        "privacy",
        "subscribe",
        "newsletter",
        "sign up",
        "log in",
    ),
    *(
        "advertisement",
        "sponsored",
        "share this",
        "read more",
        "comments",
        "reply",
        "wrote:",
    ),
)
_SHORT_BLOCK_CHARS = 200
_MIN_BODY_CHARS = 100
_NAME_LENGTH = 30
# Multiplier applied to a text's prose score for each enclosing menu, sidebar or other page chrome.
_PAGE_CHROME_WEIGHT = 0.02
_BOILERPLATE_WEIGHT = 0.3
_DOMINANT_SHARE = 0.9


class PageBatch:
    """A batch of pages parsed into one forest, with per-node ``kinds`` indices and ``texts``."""

    def __init__(self, htmls: Iterable[str]):
        nodes = [node for html in htmls for node in parse_page(html)]
        parent, depth, self._links, self._controls = (
            np.fromiter(map(attrgetter(name), nodes), np.int32, len(nodes))
            for name in ("parent", "depth", "link_chars", "n_controls")
        )
        root = np.flatnonzero(parent < 0)[np.cumsum(parent < 0) - 1]
        self.forest = Forest(np.where(parent < 0, -1, root + parent), depth)
        self.kinds = np.array([NODE_KINDS.index(node.kind) for node in nodes], np.int8)
        self.texts = [node.text for node in nodes]
        self._names = {
            index: node.names for index, node in enumerate(nodes) if node.names
        }
        self._anchors = {
            index: node.anchor for index, node in enumerate(nodes) if node.anchor
        }
        self._pieces = {
            index: node.pieces for index, node in enumerate(nodes) if node.pieces
        }

    def block(self, run_index: int, keep_mask: np.ndarray) -> str:
        """Return the text of a text run, including only the inserts selected by ``keep_mask``."""
        if run_index not in self._pieces:
            return self.texts[run_index]
        segments = enumerate(self._pieces[run_index])
        included = (
            segment
            for i, segment in segments
            if i % 2 == 0 or keep_mask[run_index + 1 + i // 2]
        )
        return " ".join("".join(included).split())

    def is_kind(self, *kinds: str) -> np.ndarray:
        """Return a boolean mask of the nodes that match any of the given kinds."""
        return np.isin(self.kinds, [NODE_KINDS.index(kind) for kind in kinds])

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node and values roughly between 0 and 1."""
        return np.column_stack(list(self.feature_columns()))

    def feature_columns(self) -> Iterator[np.ndarray]:
        """Yield the columns of ``features`` lazily to limit memory use on very large pages."""
        forest, link_chars = self.forest, self._links
        char_counts = np.fromiter(map(len, self.texts), np.int32, len(self.texts))
        run_indices = np.append(np.flatnonzero(char_counts), len(char_counts) - 1)
        first_run = run_indices[
            np.searchsorted(run_indices, np.arange(len(char_counts)))
        ]
        hints, id_matches_heading, is_article_section = self._hints(first_run)
        roles, is_wrapper, is_article_header = self._furniture_roles(
            hints, char_counts - link_chars
        )
        is_chrome = np.any(roles, axis=0)
        is_boilerplate = np.fromiter(
            map(_is_boilerplate, self.texts), bool, len(char_counts)
        )
        is_boilerplate[first_run[id_matches_heading]] = False
        yield from (self.kinds == kind for kind in range(len(NODE_KINDS)))
        yield from (*hints.values(), id_matches_heading, is_article_section)
        yield from (forest.sum_down(role) > 0 for role in roles)
        yield from (
            is_chrome,
            is_wrapper,
            is_article_header,
            forest.sum_down(is_article_header) > 0,
        )
        yield from self._openings(first_run, char_counts, is_boilerplate)
        yield from self._textures(char_counts, is_boilerplate)

        chrome_depth = forest.sum_down(is_chrome)
        prose_score = (char_counts - link_chars) * _PAGE_CHROME_WEIGHT ** np.minimum(
            chrome_depth, 5
        )
        prose_score[is_boilerplate] *= _BOILERPLATE_WEIGHT
        prose_share = forest.sum_up(prose_score)
        prose_share /= np.maximum(forest.at_root(prose_share), 1e-9)
        yield from (prose_share, (prose_share > _DOMINANT_SHARE) & (chrome_depth == 0))
        yield from self._landmarks(
            prose_score, chrome_depth, is_chrome, hints["content"] & (chrome_depth == 0)
        )

    def _textures(
        self, char_counts: np.ndarray, is_boilerplate: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield subtree features: text length, text composition and child counts by kind."""
        forest = self.forest
        subtree_chars = np.maximum(forest.sum_up(char_counts), 1)
        ends_sentence = np.array(
            [text.endswith((".", "!", "?", "。")) for text in self.texts]
        )
        yield np.log(subtree_chars) / 8
        for values in (
            self._links,
            char_counts * ends_sentence,
            char_counts * is_boilerplate,
        ):
            yield forest.sum_up(values) / subtree_chars
        for values in (is_boilerplate, self._controls):
            yield np.minimum(
                forest.sum_up(values) * _SHORT_BLOCK_CHARS / subtree_chars, 1
            )
        is_multi_block = ~self.is_kind(*_FLOW_KINDS) & (
            forest.sum_up(char_counts > 0) > 1
        )
        for values in (is_multi_block, self.is_kind("paragraph")):
            yield np.minimum(forest.sum_children(values), 4) / 4
        yield self._plain_boxes()

    def _furniture_roles(
        self, hints: dict[str, np.ndarray], prose_chars: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return masks for each page chrome role (menu, ad, etc.), wrappers and article headers.

        Wrappers and an article's own header look like chrome but are excluded from the roles. A
        wrapper, such as a page-wide form or a "content-sidebar-wrap", contains either the main
        element or most of the prose together with an article marker.
        """
        forest = self.forest
        roles = {hint: mask for hint, mask in hints.items() if hint != "content"}
        roles |= {
            hint: roles[hint] | self.is_kind(kind)
            for hint, kind in _HINT_TO_KIND.items()
        }
        has_main, has_title, has_heading = (
            forest.sum_up(self.is_kind(kind)) > 0
            for kind in ("main", "title", "heading")
        )
        subtree_prose = forest.sum_up(prose_chars)
        n_markers = forest.sum_up(self.is_kind("main", "article", "title"))
        is_column_layout = (
            hints["sidebar"]
            & hints["content"]
            & (2 * n_markers >= forest.at_root(n_markers))
        )
        wraps_article = (
            is_column_layout | has_title & ~roles["header"] & ~roles["comments"]
        )
        is_wrapper = has_main | wraps_article & (
            2 * subtree_prose > forest.at_root(subtree_prose)
        )
        in_article = (
            forest.sum_down(self.is_kind("article", "main") | hints["content"]) > 0
        )
        is_article_header = roles["header"] & in_article & (has_title | has_heading)
        is_article_header &= forest.sum_up(roles["menu"]) == 0
        is_wrapper &= np.any(list(roles.values()), axis=0)
        return (
            [role & ~is_wrapper & ~is_article_header for role in roles.values()],
            is_wrapper,
            is_article_header,
        )

    def _openings(
        self, first_run: np.ndarray, char_counts: np.ndarray, is_boilerplate: np.ndarray
    ) -> list[np.ndarray]:
        """Return features of the first text run in each multi-block container.

        These help detect comment threads and teasers that have no descriptive class or ID.
        """
        forest, link_chars = self.forest, self._links
        is_container = self.is_kind("box", "section", "article", "item") & (
            forest.sum_up(char_counts > 0) > 1
        )
        run_parent = forest.parent[first_run]
        signals = [
            is_boilerplate[first_run],
            2 * link_chars[first_run] > char_counts[first_run],
        ]
        signals += [
            self.is_kind(kind)[run_parent] for kind in ("title", "heading", "paragraph")
        ]
        signals.append(
            self.is_kind("box")[run_parent] & (char_counts[first_run] < _NAME_LENGTH)
        )
        return [is_container & signal for signal in signals]

    def _landmarks(
        self,
        prose_score: np.ndarray,
        chrome_depth: np.ndarray,
        is_chrome: np.ndarray,
        has_content_hint: np.ndarray,
    ) -> list[np.ndarray]:
        """Return each node's position relative to articles, the title and the densest prose."""
        forest = self.forest
        node_index = np.arange(len(prose_score))
        is_article = self.is_kind("article") & ~is_chrome
        title_candidates = self.is_kind("title") & (
            (chrome_depth == 0) | (forest.sum_down(is_article) > 0)
        )
        title_index = forest.best(title_candidates * forest.sum_up(prose_score))
        is_title = title_candidates & (node_index == title_index)

        # The title's chrome depth is the baseline for the article; deeper nodes are penalized again.
        within_title_depth = ~is_title[title_index] | (
            chrome_depth <= chrome_depth[title_index]
        )
        non_title_prose = forest.sum_up(
            prose_score * within_title_depth * (forest.sum_down(is_title) == 0)
        )
        has_enough_prose = non_title_prose >= np.minimum(
            _MIN_BODY_CHARS, forest.at_root(non_title_prose)
        )
        container_candidates = (forest.sum_up(is_title) > 0) & (
            has_enough_prose | is_article
        )
        is_title_container = container_candidates & (
            forest.sum_children(container_candidates) == 0
        )

        is_flow = self.is_kind(*_FLOW_KINDS) | self._plain_boxes()
        direct_prose = (
            forest.sum_children(forest.sum_up(prose_score) * is_flow) * ~is_flow
        )
        weights = np.where(
            within_title_depth,
            1 + 4 * forest.sum_down(is_title_container),
            _PAGE_CHROME_WEIGHT,
        )
        body_index = forest.best(direct_prose * weights)

        columns = [
            node_index < title_index,
            node_index < body_index,
            forest.sum_up(is_title) > 0,
        ]
        columns += [
            chrome_depth > 0,
            chrome_depth > chrome_depth[body_index],
            chrome_depth <= chrome_depth[body_index],
        ]
        for landmark in (
            is_article,
            self.is_kind("main"),
            has_content_hint,
            is_title_container,
            node_index == body_index,
        ):
            inside = forest.sum_down(landmark) > 0
            contains = forest.sum_up(landmark) > 0
            outside = forest.at_root(contains) & ~inside & ~contains
            columns += [landmark, inside, contains & ~inside, outside]
        return columns

    def _plain_boxes(self) -> np.ndarray:
        """Return a mask of containers with only one text run, which many sites use as paragraphs."""
        n_runs = self.forest.sum_children(self.is_kind("text"))
        n_others = self.forest.sum_children(~self.is_kind("text"))
        return self.is_kind("box") & (n_runs == 1) & (n_others == 0)

    def _hints(
        self, first_run: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return a node mask per hint, plus two masks of nodes whose ID only names a topic.

        An ID such as "side-effects" is treated as a topic if it matches the element's opening
        heading, or if the element is a section of an article.
        """
        hints = {hint: np.zeros(len(self.kinds), bool) for hint in HINTS}
        starts_with_heading = self.is_kind("title", "heading")[
            self.forest.parent[first_run]
        ]
        section_in_article = self.is_kind("section") & (
            self.forest.sum_down(self.is_kind("article")) > 0
        )
        id_matches_heading, is_article_section = np.zeros((2, len(self.kinds)), bool)
        named_nodes = list(self._names.items())
        for node, anchor in self._anchors.items():
            anchor_hints = hints_of(anchor)
            if anchor_hints.groups - {"content"} and not anchor_hints.is_sure:
                heading = (
                    self.texts[first_run[node]] if starts_with_heading[node] else ""
                )
                id_matches_heading[node] = tokenize_names(anchor) - {
                    "sec",
                    "section",
                } <= tokenize_names(heading)
                is_article_section[node] = section_in_article[node]
            if not id_matches_heading[node] and not is_article_section[node]:
                named_nodes.append((node, anchor))
        for node, names in named_nodes:
            for hint in hints_of(names).groups:
                hints[hint][node] = True
        return hints, id_matches_heading, is_article_section


def _is_boilerplate(text: str) -> bool:
    """Check for a boilerplate phrase in a short block; in long blocks it is a weak signal."""
    return 0 < len(text) <= _SHORT_BLOCK_CHARS and any(
        map(text.lower().__contains__, _BOILERPLATE_PHRASES)
    )
