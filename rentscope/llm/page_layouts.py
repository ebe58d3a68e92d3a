"""Synthetic training pages for the HTML extractor: random text in common article layouts.

Pages are generated from components, so the ground-truth main text is known without manual
labelling. Components use semantic tags, descriptive class names or neither, so the tree model also
learns to handle pages without markup hints.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUT_PAGES = 1200

# Maps each page component to the semantic tags and class names that sites use for it.
_MARKUP = {
    "masthead": ("header", "site-header masthead header top topbar"),
    "menu": ("nav", "menu main-nav navbar breadcrumbs navigation"),
    "notice": ("div aside", "cookie-notice consent banner alert notice"),
    "advert": ("div aside", "ad ad-slot advert sponsored promo"),
    "links": ("aside nav", "related related-posts share-bar post-tags"),
    "sidebar": ("aside", "sidebar widget-area side right-rail"),
    "signup": ("form", "newsletter subscribe search-form signup"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article div", "comment comment-body reply"),
    "footer": ("footer", "footer site-footer legal copyright"),
    "main": ("main", "main content main-column"),
    "article": ("article", "post entry story article"),
    "title": ("header", "entry-header post-head title"),
    "body": ("div section", "entry-content article-body text prose"),
}


class _PageBuilder:
    """Builder for one synthetic page. ``blocks`` accumulates its ground-truth main text."""

    def __init__(self, seed: int) -> None:
        self.blocks: list[str] = []
        self._random = rng = random.Random(seed)
        self._styles = rng.choice(
            ["t", "t", "n", "n", "o", "o", "tn", "to", "tno", "no"]
        )
        self._stops = rng.choice([0.0, 0.08, 0.15, 0.15, 0.25])
        self._paragraph_words = rng.choice([6, 20, 40, 40, 80, 150])
        self._nesting = rng.choices([0, 1, 3], [8, 1, 1])[0]
        self._paragraph_tag = "p" if self._chance(0.9) else "div"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(
        self, factory, min_count: int, max_count: int, separator: str = ""
    ) -> str:
        return separator.join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, factory, probability: float) -> str:
        return factory() if self._chance(probability) else ""

    def _word(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(3, 8))
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return self._some(self._word, min_words, max_words, " ")

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._some(
            lambda: self._word() + "." * self._chance(self._stops),
            min_words,
            max_words,
            " ",
        )

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/{self._word()}">{self._phrase(1, max_words)}</a>'

    def _part(self, component: str, inner_html: str) -> str:
        """Wrap a component using a semantic (t)ag, a descriptive class (n)ame or an (o)paque div."""
        tag, css_class = (
            self._random.choice(options.split()) for options in _MARKUP[component]
        )
        style = self._random.choice(self._styles)
        if style == "o":
            return f'<div class="c{self._random.randrange(99)}">{inner_html}</div>'
        if style == "n":
            use_paragraph = not re.search("<(?!/?a)", inner_html) and self._chance(0.4)
            tag = (
                "p" if use_paragraph else self._random.choice(["div", "div", "section"])
            )
            return f'<{tag} class="{css_class}">{inner_html}</{tag}>'
        needs_class = tag in ("div", "section") or self._chance(0.3)
        return f'<{tag} class="{css_class * needs_class}">{inner_html}</{tag}>'

    def _boxed(self, inner_html: str) -> str:
        depth = self._random.randint(0, self._nesting)
        return "<div>" * depth + inner_html + "</div>" * depth

    def _link_list(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._some(
                lambda: self._link(max_words), 2, 8, self._random.choice([" ", " | "])
            )
        return (
            f"<ul>{self._some(lambda: f'<li>{self._link(max_words)}</li>', 2, 6)}</ul>"
        )

    def _heading(self) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._phrase(1, 4)}</{tag}>"

    def _blurb(self, max_words: int = 40) -> str:
        text = self._prose(3, max_words) + self._maybe(lambda: " " + self._link(), 0.4)
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _menu(self) -> str:
        return self._part("menu", self._link_list(2))

    def _masthead(self) -> str:
        tag = self._random.choice(["h1", "h1", "div", "p", "span"])
        site_name = self._link() if self._chance(0.6) else self._phrase(1, 3)
        extras = self._maybe(lambda: self._blurb(12), 0.4) + self._maybe(
            self._menu, 0.5
        )
        return self._part("masthead", f"<{tag}>{site_name}</{tag}>{extras}")

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb() + "<button>OK</button>" * self._chance(0.6)
        )

    def _advert(self) -> str:
        has_opaque_style = "o" in self._styles
        if not has_opaque_style and self._chance(0.1):
            return f'<div><span class="sponsored">{self._prose(3, 30)}</span></div>'
        return self._part(
            "advert", self._link(12) if has_opaque_style else self._blurb(60)
        )

    def _links(self) -> str:
        return self._part("links", self._maybe(self._heading, 0.6) + self._link_list(9))

    def _signup(self) -> str:
        fields = f"<label>{self._phrase(1, 4)}</label><input><button>Send</button>"
        return self._part("signup", self._maybe(lambda: self._blurb(25), 0.6) + fields)

    def _about(self) -> str:
        return self._heading() + self._some(
            lambda: f"<p>{self._prose(5, 150)}</p>", 1, 3
        )

    def _sidebar(self) -> str:
        widgets = [self._links, self._advert, self._signup, self._about, self._about]
        return self._part(
            "sidebar", self._some(lambda: self._random.choice(widgets)(), 1, 3)
        )

    def _comments(self) -> str:
        author_template = self._random.choice(
            ["<b>{}</b>", "<div>{}</div>", '<a href="/u">{}</a>']
        )
        reply_link = '<a href="#reply">Reply</a>' * self._chance(0.5)
        max_words = self._random.choice([20, 60, 200])
        wrap_comments = "o" in self._styles or self._chance(0.7)

        def build_comment() -> str:
            body = self._some(lambda: f"<p>{self._prose(3, max_words)}</p>", 1, 2)
            comment_html = (
                author_template.format(self._phrase(1, 4)) + body + reply_link
            )
            return self._part("comment", comment_html) if wrap_comments else body

        thread = self._some(build_comment, 1, 5) + self._maybe(self._signup, 0.3)
        return self._part("comments", self._maybe(self._heading, 0.7) + thread)

    def _footer(self) -> str:
        return self._part(
            "footer", self._blurb() + self._maybe(lambda: self._link_list(2), 0.4)
        )

    def _main_block(self, tag: str, text: str) -> str:
        self.blocks.append(text)
        words = text.split(" ")
        if len(words) > 5 and self._chance(0.3):
            start = self._random.randrange(len(words) - 2)
            span = self._random.randint(0, 2)
            open_tag, close_tag = self._random.choice(
                [('<a href="/a">', "</a>"), ("<b>", "</b>")]
            )
            words[start] = open_tag + words[start]
            words[start + span] += close_tag
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _paragraph(self) -> str:
        max_words = 4 if self._chance(0.1) else 2 * self._paragraph_words
        return self._main_block(self._paragraph_tag, self._prose(1, max_words))

    def _subheading(self) -> str:
        return self._main_block(self._random.choice(["h2", "h3"]), self._phrase(1, 8))

    def _table_row(self) -> str:
        return f"<tr>{self._some(lambda: self._main_block('td', self._phrase(1, 3)), 2, 3)}</tr>"

    def _list_item(self) -> str:
        return self._main_block("li", self._prose(1, 20))

    def _passage(self) -> str:
        if self._chance(0.75):
            return self._boxed(self._paragraph())
        factories = [
            self._subheading,
            lambda: self._main_block(
                self._random.choice(["blockquote", "pre"]), self._prose(3, 50)
            ),
            lambda: f"<blockquote>{self._paragraph()}</blockquote>",
            lambda: f"<figure><img>{self._main_block('figcaption', self._prose(3, 15))}</figure>",
            lambda: f"<ul>{self._some(self._list_item, 2, 5)}</ul>",
            lambda: f"<table>{self._some(self._table_row, 1, 3)}</table>",
            self._advert,
            self._links,
            self._signup,
        ]
        return self._random.choices(factories, [6, 2, 1, 1, 3, 1, 4, 2, 1])[0]()

    def _article(self) -> str:
        tag = self._random.choices(["h1", "h2", ""], [8, 1, 1])[0]
        title = tag and self._main_block(tag, self._prose(1, 12))
        if self._chance(0.15):
            title = re.sub(r"^(<h.>)(.*)(</h.>)$", r'\1<a href="/self">\2</a>\3', title)
        max_passages = self._random.choice([0, 3, 6, 14])

        def build_passages() -> str:
            subheading = self._maybe(self._subheading, 0.15)
            return (
                subheading
                + self._paragraph()
                + self._some(self._passage, 0, max_passages)
            )

        def build_section() -> str:
            html = build_passages()
            return (
                self._part("body", html)
                if self._chance(0.6)
                else f"<section>{html}</section>"
            )

        max_sections = self._random.choices([0, 1, 3], [5, 2, 3])[0]
        body = self._some(build_section, min(max_sections, 1), max_sections)
        if not body and self._chance(0.15):
            self.blocks.append(body := self._prose(1, 4 * self._paragraph_words))
        body = self._boxed(body or build_passages())
        boilerplate = self._maybe(self._links, 0.2)
        # Sites that mark up the article also mark up any comments or footer nested in it.
        if self._styles == "o" or "o" not in self._styles:
            boilerplate += self._maybe(self._comments, 0.2)
        if "o" not in self._styles:
            boilerplate += self._maybe(self._footer, 0.15)
        if self._chance(0.1):
            return title + body + boilerplate
        if self._chance(0.08):
            return title + self._part("article", body + boilerplate)
        title = (
            self._part("title", title)
            if title and self._chance(0.3)
            else self._boxed(title)
        )
        return self._part("article", title + body + boilerplate)

    def html(self) -> str:
        """Generate the page's HTML, appending its main text to ``blocks``."""
        rng, maybe = self._random, self._maybe
        if self._chance(0.03):
            self.blocks.append(self._prose(1, 2 * self._paragraph_words))
            return rng.choice(["{}", "<body>{}</body>"]).format(*self.blocks)
        if self._chance(0.07):
            paragraphs = self._some(self._paragraph, 1, rng.choice([1, 5, 25]))
            return rng.choice(["{}", "<body>{}</body>"]).format(paragraphs)
        noise = rng.choice([0.0, 0.5, 1.0, 1.0, 1.0])
        n_articles = 1 if "o" in self._styles else rng.choices([0, 1, 2], [1, 20, 1])[0]
        main = maybe(self._advert, 0.3 * noise) + self._some(
            self._article, n_articles, n_articles
        )
        main += maybe(self._links, 0.3 * noise) + maybe(self._comments, 0.5 * noise)
        columns = [self._part("main", main) if self._chance(0.5) else main]
        columns.insert(rng.randint(0, 1), maybe(self._sidebar, 0.6 * noise))
        layout_templates = [
            "{}{}",
            '<div class="row"><div class="col">{}</div><div class="col">{}</div></div>',
            '<div class="wrapper with-sidebar">{}{}</div>',
            "<table><tr><td>{}</td><td>{}</td></tr></table>",
            "<form>{}{}</form>",
        ]
        parts = [
            maybe(self._masthead, 0.7 * noise) + maybe(self._menu, 0.7 * noise),
            rng.choices(layout_templates, [12, 4, 2, 2, 1])[0].format(*columns),
            maybe(self._signup, 0.2 * noise) + maybe(self._footer, 0.9 * noise),
        ]
        parts.insert(rng.randint(0, 3), maybe(self._notice, 0.4 * noise))
        content = "".join(parts)
        for _ in range(rng.choice([0, 0, 1, 3])):
            content = f"<div>{content}</div>"
        return f"<html><body>{content}</body></html>" if self._chance(0.9) else content


def generate_layout_pages(
    spark: SparkSession, n_pages: int = LAYOUT_PAGES, first_seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` rows of ``html, main_text``. Each page is deterministic for its seed."""

    @F.arrow_udf("html string, main_text string")
    def build_pages(seeds: pa.Array) -> pa.Array:
        builders = [_PageBuilder(seed) for seed in seeds.to_pylist()]
        html = pa.array([builder.html() for builder in builders], pa.string())
        main_texts = pa.array(
            ["\n\n".join(builder.blocks) for builder in builders], pa.string()
        )
        return pa.StructArray.from_arrays([html, main_texts], ["html", "main_text"])

    seeds = spark.range(first_seed, first_seed + n_pages)
    return seeds.select(build_pages("id").alias("page")).select("page.*")
