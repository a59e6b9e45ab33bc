"""Synthetic training pages with labelled main text, in common web layouts.

They cover the typical page sections and include sites with no semantic tags or descriptive classes.
"""

import string
from collections.abc import Callable
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatmart.llm.pages.dom import LABEL_ATTRIBUTE, ROLES


def generate_example_pages(
    spark: SparkSession, count: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate `count` labelled pages in an `html` column."""

    @F.arrow_udf("string")
    def generate_html(seeds: pa.Array) -> pa.Array:
        return pa.array(map(generate_example_page, seeds.to_pylist()), pa.string())

    return spark.range(seed, seed + count).select(generate_html("id").alias("html"))


def generate_example_page(seed: int) -> str:
    """Generate the HTML for one labelled page."""
    return _SyntheticSite(seed).page()


class _SyntheticSite:
    """Page generator with per-site probabilities of using semantic tags and descriptive classes."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._semantic = self._random.choice([0, 0, 0.5, 1])
        self._naming = self._random.choice([0, 0.7, 1, 1])

    def page(self) -> str:
        article = self._article() if self._chance(0.95) else ""
        # Without an article container, boilerplate is only identifiable by its tag or class name.
        is_unwrapped = not article or self._chance(0.12)
        maybe_section = partial(self._maybe, named=is_unwrapped)
        if not is_unwrapped:
            article = self._element("content", article, label=1)
            if "<h1" not in article and self._chance(0.4):
                article = f"<div><h1>{self._words(2, 12)}</h1>{article}</div>"
        after_article = maybe_section(0.4, "comments") + maybe_section(0.2, "teasers")
        middle = [maybe_section(0.5, "sidebar"), self._wrapped(article + after_article)]
        self._random.shuffle(middle)
        top = (
            maybe_section(0.6, "header")
            + maybe_section(0.7, "menu")
            + maybe_section(0.3, "notice")
        )
        bottom = "".join(
            maybe_section(0.2, role) for role in ("advert", "form", "sidebar", "notice")
        )
        parts = [
            top,
            maybe_section(0.3, "advert"),
            self._wrapped("".join(middle)),
            bottom,
        ]
        body = self._wrapped("".join(parts) + maybe_section(0.85, "footer"))
        return f'<body {LABEL_ATTRIBUTE}="1">{body if self._chance(0.92) else article}</body>'

    def _article(self) -> str:
        blocks = [
            self._block() for _ in range(self._random.choice([0, 0, 1, 2, 3, 5, 8, 16]))
        ]
        body = self._wrapped(self._paragraph() + "".join(blocks))
        if self._chance(0.25):
            body = self._element("content", body, label=1, semantic=False)
        tag = self._random.choice(["h1"] * 7 + ["h2", ""])
        title = f"<{tag}>{self._words(1, 12)}</{tag}>" if tag else ""
        if tag == "h1" and self._chance(0.2):
            title = self._element("header", title, label=1)
        tail = [
            self._maybe(0.15, role, named=True)
            for role in ("sidebar", "footer", "comments")
        ]
        return title + body + "".join(tail)

    def _block(self) -> str:
        choices = ["text"] * 9 + [
            "heading",
            "heading",
            "list",
            "table",
            "quote",
            "bare",
            "inset",
        ]
        match self._random.choice(choices):
            case "heading":
                return f"<h2>{self._words(1, 8)}</h2>"
            case "list":
                return f"<ul>{self._repeat(2, 5, lambda: f'<li>{self._words(1, 15)}</li>')}</ul>"
            case "table":
                row = f"<tr>{self._repeat(2, 3, lambda: f'<td>{self._words(1, 4)}</td>')}</tr>"
                return f"<table>{row * 2}</table>"
            case "quote":
                tag = self._random.choice(["blockquote", "section", "div"])
                return f"<{tag}>{self._repeat(1, 2, self._paragraph)}</{tag}>"
            case "bare":
                return self._random.choice(["{}", "<div>{}</div>"]).format(
                    self._words(3, 80)
                )
            case "inset":
                role = self._random.choice(
                    ["advert", "advert", "sidebar", "form", "notice"]
                )
                return self._maybe(1, role, named=True)
        return self._paragraph()

    def _maybe(self, probability: float, role: str, named: bool) -> str:
        if not self._chance(probability):
            return ""
        heading = f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.6)
        filler = self._random.choice(
            [self._words(2, 25), f"<p>{self._words(2, 45)}</p>"]
        )
        match role:
            case "menu":
                inner_html = self._links()
            case "header":
                template = self._random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
                inner_html = template.format(
                    self._random.choice([self._link(), self._words(1, 4)])
                )
                inner_html += self._random.choice(
                    [self._element("menu", self._links()), filler, ""]
                )
            case "comments":
                inner_html = heading + self._repeat(1, 5, self._comment)
            case "teasers":
                role = "sidebar"
                inner_html = heading + self._repeat(1, 3, self._teaser)
            case "sidebar" | "footer" if self._chance(0.6):
                inner_html = heading + filler * self._chance(0.3) + self._links()
            case _:
                inner_html = filler + self._link() * self._chance(0.4)
        return self._element(role, inner_html, named=named)

    def _teaser(self) -> str:
        return self._element(
            "content", f"<h3>{self._link()}</h3><p>{self._words(5, 30)}</p>"
        )

    def _comment(self) -> str:
        author = f"<div>{self._random.choice([self._link(), self._words(1, 4)])}</div>"
        text = author * self._chance(0.6) + self._paragraph()
        return self._element(
            self._random.choice(["comments", "comments", "content"]), text
        )

    def _element(
        self,
        role: str,
        inner_html: str,
        label: int = 0,
        *,
        named: bool = False,
        semantic: bool = True,
    ) -> str:
        """Render a labelled element. If `named`, its tag or class always identifies its role."""
        tags, keywords = (names.split() for names in ROLES[role])
        use_role_tag = tags and semantic and self._chance(self._semantic)
        tag = self._random.choice(
            tags if use_role_tag else ["div", "div", "div", "section", "td"]
        )
        use_role_class = (
            self._chance(0.3) if use_role_tag else named or self._chance(self._naming)
        )
        class_name = self._random.choice(keywords) if use_role_class else "box"
        element = f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{label}">{inner_html}</{tag}>'
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.25):
            has_article = "<h1" in inner_html and "<p>" in inner_html
            misleading = ["has-sidebar", "with-comments", "form"] * has_article
            class_name = self._random.choice(
                ["row", "wrap", "container", "main", "content", *misleading]
            )
            inner_html = f'<div class="{class_name}">{inner_html}</div>'
        return inner_html

    def _paragraph(self) -> str:
        text = self._words(1, self._random.choice([6, 30, 60, 200]))
        return f"<p>{text}{f' {self._link()} {self._words(2, 30)}' * self._chance(0.2)}</p>"

    def _links(self) -> str:
        if self._chance(0.4):
            return self._repeat(
                2, 6, lambda: self._link() + self._random.choice([" ", " | "])
            )
        return f"<ul>{self._repeat(2, 5, lambda: f'<li>{self._link()}</li>')}</ul>"

    def _link(self) -> str:
        return f'<a href="/">{self._words(1, self._random.choice([1, 2, 8]))}</a>'

    def _words(self, min_count: int, max_count: int) -> str:
        lengths = self._random.choices(
            range(2, 10), k=self._random.randint(min_count, max_count)
        )
        return " ".join(string.ascii_lowercase[:length] for length in lengths)

    def _repeat(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
