"""Markup-based detection of the text blocks that make up a page's main article."""

from collections.abc import Iterable
from itertools import accumulate

from jobmill.llm.outline import (
    ARTICLE,
    CERTAIN,
    HEADING_TAGS,
    LIKELY,
    MAIN,
    SUSPECT,
    Outline,
    Subtree,
    with_ancestors,
)


class PageContent:
    """The content of a page after removing the ``deleted`` subtrees and boilerplate elements (frames).

    A boilerplate element is kept if it is a content wrapper, meaning that it contains either the article, or the
    headline and over a third of the text.
    """

    def __init__(self, outline: Outline, deleted: Iterable[Subtree] = ()):
        self._outline = outline
        self.kept = bytearray([True]) * len(outline.blocks)
        self._delete(deleted)
        self.deleted_chars = sum(map(len, outline.blocks)) - self._sizes[-1]

        self._anchored = with_ancestors(
            tree for tree in self._trees if tree.tag == "h1" or tree.role == MAIN
        )
        self._delete(
            tree
            for tree in self._trees
            if tree.frame == CERTAIN and not self._wraps(tree)
        )
        self._delete(self._doubtful_frames())

    def _delete(self, trees: Iterable[Subtree]) -> None:
        for tree in trees:
            self.kept[tree.start : tree.end] = bytes(tree.end - tree.start)
        self._sizes = [
            0,
            *accumulate(
                len(block) * kept
                for block, kept in zip(self._outline.blocks, self.kept)
            ),
        ]
        self._trees = [tree for tree in self._outline.subtrees if self._size(tree)]

    def _size(self, tree: Subtree) -> int:
        return self._sizes[tree.end] - self._sizes[tree.start]

    def _dominates(self, tree: Subtree) -> bool:
        return 3 * self._size(tree) > self._sizes[-1]

    def _wraps(self, tree: Subtree) -> bool:
        return (
            tree in self._anchored
            and tree.role != ARTICLE
            and tree.end - tree.start > 1
            and self._dominates(tree)
        )

    def _with_role(self, role: str) -> list[Subtree]:
        return [tree for tree in self._trees if tree.role == role]

    def _lead_article(self) -> list[Subtree]:
        """Return the primary article, if marked up. Articles in small boilerplate elements are skipped as teasers."""
        with_headline = with_ancestors(tree for tree in self._trees if tree.tag == "h1")
        boilerplate = [
            tree
            for tree in self._trees
            if tree.frame >= (SUSPECT if with_headline else LIKELY)
        ]
        small_boilerplate = (
            tree
            for tree in boilerplate
            if tree not in with_headline and not self._dominates(tree)
        )
        in_boilerplate, teasers = map(
            self._outline.with_descendants, (boilerplate, small_boilerplate)
        )
        articles = (tree for tree in self._with_role(ARTICLE) if tree not in teasers)
        return sorted(
            articles,
            key=lambda tree: (
                tree in with_headline,
                tree not in in_boilerplate,
                self._size(tree),
            ),
        )[-1:]

    def _doubtful_frames(self) -> list[Subtree]:
        """Return the boilerplate to remove based on its name. ``SUSPECT`` names never remove content or sections."""
        lead = self._lead_article()
        articles = self._with_role(ARTICLE)
        mains = self._with_role(MAIN)
        protected = with_ancestors(lead + mains)
        in_content = self._outline.with_descendants(articles if lead else mains)
        sections = with_ancestors(
            tree for tree in self._trees if tree.tag in HEADING_TAGS
        ) - with_ancestors(articles)

        def should_remove(tree: Subtree) -> bool:
            if tree.frame == LIKELY:
                return not self._wraps(tree)
            return tree.frame == SUSPECT and not (
                tree in in_content or tree in sections or self._dominates(tree)
            )

        return [
            tree
            for tree in self._trees
            if tree not in protected and should_remove(tree)
        ]

    def marked(self, *roles: str) -> list[bool] | None:
        """Return a mask of the remaining blocks under the first role that has any, or ``None`` if no role does."""
        if not (trees := next(filter(None, map(self._with_role, roles)), None)):
            return None
        mask = bytearray(len(self.kept))
        for tree in trees:
            mask[tree.start : tree.end] = self.kept[tree.start : tree.end]
        return list(map(bool, mask))

    def _around_headline(self) -> list[bool]:
        headlines = [tree for tree in self._trees if tree.tag == "h1"]
        start, end = (
            (headlines[0].start, headlines[-1].end)
            if headlines
            else (0, len(self.kept))
        )
        wrappers = (
            tree
            for tree in self._trees
            if tree.start <= start and end <= tree.end and self._wraps(tree)
        )
        block_range = next(
            (range(tree.start, tree.end) for tree in wrappers), range(len(self.kept))
        )
        blocks = enumerate(zip(self.kept, self._outline.linked))
        return [
            bool(kept) and not linked and index in block_range
            for index, (kept, linked) in blocks
        ]

    def article(self) -> list[bool]:
        """Return a mask of the article blocks, by role or else from the non-link blocks in the headline's wrapper."""
        return self.marked(ARTICLE, MAIN) or self._around_headline()
