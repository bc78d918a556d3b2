"""Synthetic labelled pages of filler text in common layouts.

They train the content model on layouts that a crawl sample may lack or cannot label: pages
without landmarks, comments and adverts inside an article, pages without an article, and articles
or sections whose class or id happens to contain a boilerplate keyword.
"""

import random
from collections.abc import Iterator

from strandgate.llm.page_features import BOILERPLATE_WORDS

_CONTAINERS = (
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    '<div class="content">{}</div>',
    '<article class="entry about-{word}">{}</article>',
    '<div class="story without-{word}">{}</div>',
    "<div>{}</div>",
    "<table><tr><td>{}</td></tr></table>",
)
_WRAPPERS = (
    "{}",
    "<div>{}</div>",
    '<div class="with-sidebar">{}</div>',
    "<form>{}</form>",
)
_BODY_PARTS = ("text",) * 6 + (
    "short",
    "heading",
    "list",
    "quote",
    "aside",
    *["box"] * 3,
)
# Boilerplate keywords that can also be the topic of an article section.
_SUBJECTS = "advertising consent copyright discussion foot legal side social".split()


def generate_example_pages(count: int = 240) -> Iterator[tuple[str, str]]:
    """Yield deterministic (HTML, main text) pairs."""
    for seed in range(count):
        page = _PageGenerator(seed)
        yield page.html(), "\n".join(page.main_blocks)


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.main_blocks: list[str] = []

    def html(self) -> str:
        choice = self._random.choice
        if self._random.random() < 0.06:
            return choice((self._body, lambda: self._main(3, 90)))()
        article = self._article() if self._random.random() < 0.92 else ""
        make_part = self._surround if article else self._furniture
        before, after = (
            "".join(make_part() for _ in range(choice((0, 1, 2, 3)))) for _ in range(2)
        )
        return f"<html><body>{choice(_WRAPPERS).format(before + article + after)}</body></html>"

    def _article(self) -> str:
        choice = self._random.choice
        title = f"<h1>{self._main(1, 9)}</h1>" if self._random.random() < 0.8 else ""
        body = self._body()
        match choice(("flat", "flat", "flat", "nested", "sections", "title apart")):
            case "nested":
                header = title and f"<header>{title}</header>"
                return f"<article>{header}<div>{body}</div><p>{self._main(5, 30)}</p></article>"
            case "sections":
                parts = "".join(
                    f"<section>{part}</section>" for part in (body, self._body())
                )
                return self._contained(title + parts)
            case "title apart":
                return f"<div>{title}{self._contained(body)}</div>"
        return self._contained(title + body)

    def _contained(self, article: str) -> str:
        choice = self._random.choice
        return choice(_CONTAINERS).format(article, word=choice(BOILERPLATE_WORDS))

    def _box(self, word: str) -> str:
        """Generate a section with a heading, labelled as content if ``word`` is a topic keyword."""
        make_text = self._main if word in _SUBJECTS else self._words
        name = self._random.choice((word, f"{word}-matters"))
        return f'<section id="{name}"><h2>{make_text(1, 3)}</h2><p>{make_text(10, 90)}</p></section>'

    def _body(self) -> str:
        parts = [f"<p>{self._main(30, 90)}</p>"]
        for _ in range(self._random.choice((0, 1, 3, 6, 20))):
            match self._random.choice(_BODY_PARTS):
                case "text":
                    parts.append(f"<p>{self._main(10, 90)}</p>")
                case "short":
                    parts.append(f"<div>{self._main(1, 4)}</div>")
                case "heading":
                    parts.append(f"<h2>{self._main(1, 6)}</h2>")
                case "list":
                    parts.append(
                        f"<ul><li>{self._main(1, 9)}<li>{self._main(1, 9)}</ul>"
                    )
                case "quote":
                    parts.append(f"<blockquote><p>{self._main(3, 30)}</p></blockquote>")
                case "box":
                    parts.append(self._box(self._random.choice(BOILERPLATE_WORDS)))
                case "aside":
                    parts.append(self._furniture())
        return "".join(parts)

    def _surround(self) -> str:
        """Generate boilerplate outside the article, the only place where it may be unmarked."""
        unmarked = (
            f"<div>{self._words(2, 14)}</div>",
            f"<div><p>{self._words(2, 14)}</p></div>",
            f"<table><tr><td>{self._words(2, 14)}</td></tr></table>",
            f"<header><h1>{self._words(1, 3)}</h1>{self._links()}</header>",
        )
        return self._random.choice([*unmarked, *(self._furniture() for _ in range(5))])

    def _furniture(self) -> str:
        num_comments = self._random.choice((1, 3, 25))
        section_id = self._random.choice(("comments", "discussion"))
        comments = "".join(
            f"<div><p>{self._words(3, 80)}</p></div>" for _ in range(num_comments)
        )
        word = self._random.choice(
            [word for word in BOILERPLATE_WORDS if word not in _SUBJECTS]
        )
        return self._random.choice(
            (
                self._box(word),
                f'<div><span class="{word}">{self._words(3, 150)}</span></div>',
                f'<span class="site-{word}">{self._words(3, 150)}</span><hr>',
                f'<div class="{word}-text"><p>{self._words(10, 90)}</p></div>',
                f"<nav>{self._links()}</nav>",
                f"<div>{self._links()}</div>",
                f"<footer>{self._words(3, 30)}</footer>",
                f"<aside><h3>{self._words(1, 3)}</h3><p>{self._words(10, 60)}</p></aside>",
                f'<div class="advert">{self._words(3, 40)}</div>',
                f'<p class="notice">{self._words(8, 40)}</p>',
                f"<form><p>{self._words(3, 20)}</p></form>",
                f'<section id="{section_id}"><h2>{self._words(1, 2)}</h2>{comments}</section>',
            )
        )

    def _links(self) -> str:
        count = self._random.randint(3, 8)
        items = (f'<li><a href="/">{self._words(1, 4)}</a></li>' for _ in range(count))
        return f"<ul>{''.join(items)}</ul>"

    def _main(self, min_words: int, max_words: int) -> str:
        self.main_blocks.append(text := self._words(min_words, max_words))
        words = text.split()
        num_linked = len(words) // self._random.choice((3, 8, 100, 100))
        return f'<a href="/">{" ".join(words[:num_linked])}</a> {" ".join(words[num_linked:])}'

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(f"{self._random.getrandbits(20):x}" for _ in range(count))
