"""Generate labelled training pages from a bounded sample of an unlabelled crawl.

Sampled pages with unambiguous article markup are labelled from that markup. A model trained only on those would
not generalise to sites without semantic markup, so words from the sample also fill synthetic layouts. These use
semantic tags, descriptive class names or neither, and their main text is known by construction.
"""

import math
from collections.abc import Iterator, Sequence
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.pages.blocks import Block, extract_leaf_blocks
from tonearm.sources.scratch import materialize

SAMPLE_PAGES = 200
LAYOUTS = 1800

# Maps each page region to the tags and the class/id keywords that sites use for it.
REGIONS = {
    "article": (
        "article",
        "article body content entry main news post prose story text",
    ),
    "advert": (
        "aside div",
        "ad ads adsbygoogle adslot advert advertisement banner promo promoted sponsored",
    ),
    "comments": (
        "section",
        "comments discussion disqus feedback reactions reader replies reply responses thread",
    ),
    "footer": (
        "footer",
        "bottom colophon contentinfo copyright foot footer imprint legal",
    ),
    "form": ("form", "contact form login newsletter search signup subscribe"),
    "header": ("header", "banner brand head header logo masthead top topbar"),
    "menu": (
        "nav",
        "breadcrumbs crumbs links menu nav navbar navigation pager pagination share social tags toolbar",
    ),
    "notice": (
        "dialog div",
        "alert consent cookie dialog disclaimer gdpr hidden modal notice overlay paywall popup",
    ),
    "sidebar": (
        "aside",
        "aside complementary more popular rail recommended related side sidebar trending widget",
    ),
}
# Generic class names that do not identify a region.
NEUTRAL_NAMES = "block box clearfix col container grid inner item layout lead left page right row section wrapper"


def derive_labelled_pages(
    pages: DataFrame, sample_size: int = SAMPLE_PAGES, num_layouts: int = LAYOUTS
) -> DataFrame:
    """Return `html` and main `text` for about `num_layouts` synthetic pages, plus sampled pages with clear markup.

    The sample is the `sample_size` rows of `pages` with the smallest `html` hashes.
    """
    sample = materialize(
        pages.select("html").orderBy(F.xxhash64("html")).limit(sample_size).distinct(),
        "pages",
    )
    layouts_per_page = math.ceil(num_layouts / max(1, sample.count()))

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for html in (html for batch in batches for html in batch["html"].to_pylist()):
            blocks, rng = extract_leaf_blocks(html), Random(html or "")
            words = [
                word
                for block in blocks
                for word in block.text.split()
                if word.isalnum()
            ] or ["text"]
            examples = [
                generate_random_layout(words, rng) for _ in range(layouts_per_page)
            ]
            if article_text := extract_marked_article(blocks):
                examples.append((html, article_text))
            yield pa.record_batch(
                [[page for page, _ in examples], [text for _, text in examples]],
                ["html", "text"],
            )

    repartitioned = sample.repartition(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(generate_examples, "html string, text string")


def extract_marked_article(blocks: Sequence[Block]) -> str | None:
    """Return the `<article>` text if it is a headline followed only by plain paragraphs, otherwise None."""
    article_blocks = [block for block in blocks if "<article>" in block.marks]
    if (
        len(article_blocks) < 2
        or article_blocks[0].box.tag != "h1"
        or article_blocks[0].box.container.tag != "article"
    ):
        return None
    article = article_blocks[0].box.container
    only_paragraphs = all(
        block.box.container is article and block.box.tag == "p"
        for block in article_blocks[1:]
    )
    is_plain = all(
        block.names == article.names and 2 * block.link_chars < len(block.text)
        for block in article_blocks
    )
    return (
        "\n".join(block.text for block in article_blocks)
        if only_paragraphs and is_plain
        else None
    )


def generate_random_layout(words: Sequence[str], rng: Random) -> tuple[str, str]:
    """Generate a synthetic page from `words` and return its HTML and main text."""
    generator = _LayoutGenerator(words, rng)
    return generator.page(), "\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self.main_blocks: list[str] = []
        self._words, self._random = words, rng
        self._tag_chance, self._name_chance = rng.choice(
            [(1, 0.2), (1, 0.8), (0.5, 0.9), (0, 1), (0, 1), (0, 0)]
        )

    def page(self) -> str:
        if self._chance(0.06):
            return (
                self._headline() if self._chance(0.5) else ""
            ) + self._article_body()
        header = self._some({"notice": 0.3, "header": 0.6, "menu": 0.8, "advert": 0.4})
        leading = self._some({"sidebar": 0.2, "menu": 0.2})
        content = "" if self._chance(0.05) else self._article()
        content += self._some(
            {"advert": 0.15, "sidebar": 0.15, "comments": 0.45, "form": 0.15}
        )
        if self._chance(0.5):
            content = self._element(
                "main" if self._chance(self._tag_chance) else "div",
                content,
                self._name("article"),
            )
        content = leading + content + self._some({"sidebar": 0.45, "advert": 0.2})
        body = (
            header
            + self._wrapped(content)
            + self._some({"form": 0.15, "footer": 0.85, "notice": 0.2})
        )
        return (
            self._element("form", body) if self._chance(0.02) else self._wrapped(body)
        )

    def _article(self) -> str:
        headline = self._headline() if self._chance(0.9) else ""
        body = self._article_body()
        if self._chance(0.3):
            body = self._element(
                self._random.choice(["div", "div", "section"]),
                body,
                self._name("article"),
            )
        trailing = self._some(
            {"menu": 0.15, "footer": 0.08, "sidebar": 0.08, "comments": 0.15},
            marked=True,
        )
        [tag] = self._random.choices(
            ["article", "main"] if self._chance(self._tag_chance) else ["div", "td"],
            [5, 1],
        )
        if self._chance(0.06):
            return headline + self._element(tag, body + trailing, self._name("article"))
        return self._element(tag, headline + body + trailing, self._name("article"))

    def _headline(self) -> str:
        headline = self._main(
            "h1" if self._chance(0.88) else "h2",
            1,
            14,
            self._random.choice(["", "", "title"]),
        )
        if self._chance(0.2):
            tag = "header" if self._chance(self._tag_chance) else "div"
            return self._element(
                tag, headline, self._random.choice(["", "entry-header", "article-head"])
            )
        return headline

    def _article_body(self) -> str:
        paragraph_tag = self._random.choice(["p"] * 7 + ["div"])
        max_words = self._random.choice([6, 30, 80, 80, 250])
        inset_prob = self._random.choice([0, 0.15, 0.4])
        boilerplate_prob = self._random.choice([0, 0, 0.1, 0.4])
        parts = []
        for _ in range(self._random.choice([1, 1, 2, 3, 4, 6, 9, 14])):
            if self._chance(inset_prob):
                parts.append(self._inset())
            parts.append(
                self._main(
                    paragraph_tag,
                    1,
                    max_words,
                    self._neutral_name() if self._chance(0.1) else "",
                )
            )
            while self._chance(boilerplate_prob):
                parts.append(
                    self._region(
                        self._random.choice(
                            "advert advert sidebar form notice menu".split()
                        ),
                        True,
                    )
                )
        if len(parts) == 1 and self._chance(0.2):
            return escape(self.main_blocks[-1])
        return "".join(
            self._element("section", part) if self._chance(inset_prob / 4) else part
            for part in parts
        )

    def _inset(self) -> str:
        tag = self._random.choice(
            "h2 h2 h3 ul ol blockquote pre table figure dl".split()
        )
        indices = self._count(1, 4)
        if tag in ("ul", "ol", "dl"):
            return self._element(
                tag,
                "".join(
                    self._main("dd" if tag == "dl" else "li", 1, 18) for _ in indices
                ),
            )
        if tag == "table":
            rows = (
                "".join(self._main("td" if row else "th", 1, 4) for _ in range(2))
                for row in indices
            )
            return self._element(
                tag, "".join(self._element("tr", cells) for cells in rows)
            )
        if tag == "figure" or (tag == "blockquote" and self._chance(0.5)):
            return self._element(
                tag, self._main("figcaption" if tag == "figure" else "p", 2, 30)
            )
        return self._main(tag, 1, 9 if tag.startswith("h") else 40)

    def _main(
        self, tag: str, min_words: int, max_words: int, css_class: str = ""
    ) -> str:
        text = self._text(
            min_words, max_words, 0.85 if tag in ("p", "div", "blockquote") else 0.25
        )
        self.main_blocks.append(text)
        words = escape(text).split()
        if len(words) > 3 and self._chance(0.2):
            words[1] = f'<a href="/">{words[1]}'
            words[min(len(words) - 2, self._random.randint(1, 6))] += "</a>"
        return self._element(tag, " ".join(words), css_class)

    def _some(self, region_probs: dict[str, float], marked: bool = False) -> str:
        return "".join(
            self._region(region, marked)
            for region, prob in region_probs.items()
            if self._chance(prob)
        )

    def _region(self, region: str, marked: bool) -> str:
        """Generate a boilerplate region. In an article or among semantic tags, it needs an identifying tag or class."""
        tag = (
            self._random.choice(REGIONS[region][0].split())
            if self._chance(self._tag_chance)
            else "div"
        )
        tag = "form" if region == "form" and self._chance(0.7) else tag
        needs_class = tag in ("div", "section") and (
            marked or self._chance(0.85 * self._tag_chance)
        )
        return self._element(
            tag, self._filling(region), self._name(region, 1 if needs_class else None)
        )

    def _filling(self, region: str) -> str:
        heading = (
            self._block(self._random.choice(["h2", "h3", "h4"]), 1, 4)
            if self._chance(0.6)
            else ""
        )
        body = self._block(
            self._random.choice(["p", "p", "div", "span", "span"]), 2, 50
        )
        if region == "menu":
            return self._links(2)
        if region == "header":
            return self._block(
                self._random.choice(["h1", "div", "a", "p"]), 1, 5
            ) + self._maybe(self._links(2))
        if region == "sidebar":
            teasers = "".join(
                self._entry(self._element("h3", self._block("a", 2, 9)), "teaser")
                for _ in range(2)
            )
            return heading + self._random.choice(
                [self._links(9), self._links(9) + body, body, teasers]
            )
        if region == "comments":
            authors = (
                self._maybe(self._block(self._random.choice("abp"), 1, 4))
                for _ in self._count(1, 5)
            )
            return heading + "".join(
                self._entry(author, "comment") for author in authors
            )
        if region == "form":
            return (
                heading
                + self._maybe(body)
                + self._block("label", 1, 6)
                + "<input>"
                + self._block("button", 1, 2)
            )
        if region == "footer":
            return self._maybe(self._links(2)) + self._maybe("&copy; ") + body
        return body + self._maybe(
            self._block("button" if region == "notice" else "a", 1, 3)
        )

    def _entry(self, header: str, css_class: str) -> str:
        content = header + "".join(self._block("p", 3, 90) for _ in self._count(1, 2))
        if self._chance(0.15):
            return content
        tag = (
            "article"
            if self._chance(self._tag_chance / 3)
            else self._random.choice(["div", "div", "li"])
        )
        return self._element(
            tag, content, css_class if self._chance(self._name_chance * 0.7) else ""
        )

    def _links(self, max_words: int) -> str:
        links = [self._block("a", 1, max_words) for _ in self._count(1, 6)]
        if self._chance(0.35):
            return self._random.choice([" ", " | "]).join(links)
        return self._element("ul", "".join(self._element("li", link) for link in links))

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        return self._element(
            tag,
            escape(self._text(min_words, max_words, 0.8 if max_words > 10 else 0.1)),
        )

    def _wrapped(self, content: str) -> str:
        css_class = self._neutral_name() + (
            " has-sidebar" if self._chance(0.1 * self._name_chance) else ""
        )
        return (
            self._element("div", content, css_class) if self._chance(0.35) else content
        )

    def _name(self, region: str, probability: float | None = None) -> str:
        if not self._chance(self._name_chance if probability is None else probability):
            return self._neutral_name() if self._chance(0.3) else ""
        return self._random.choice(REGIONS[region][1].split()) + self._maybe(
            f"-{self._neutral_name()}"
        )

    def _neutral_name(self) -> str:
        return self._random.choice(NEUTRAL_NAMES.split())

    def _text(self, min_words: int, max_words: int, full_stop_prob: float) -> str:
        num_words = min_words + int(
            (max_words - min_words + 1) * self._random.random() ** 1.5
        )
        return " ".join(
            self._random.choices(self._words, k=num_words)
        ) + "." * self._chance(full_stop_prob)

    def _count(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _maybe(self, content: str) -> str:
        return content * self._chance(0.5)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _element(tag: str, content: str, css_class: str = "") -> str:
        return (
            f'<{tag} class="{css_class}">{content}</{tag}>'
            if css_class
            else f"<{tag}>{content}</{tag}>"
        )
