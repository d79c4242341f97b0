"""HTML markup to readable text, with native regex expressions.

Structure is handled by Spark's regex functions (comments, scripts, styles and
navigation removed; the article body preferred, else the body). Only character
references are decoded in Python, by an Arrow-batched pandas UDF that runs on rows
holding an '&' and applies the standard library's HTML5 rules.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Elements whose whole content is not page text.
DROPPED_ELEMENTS = ["script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "svg"]
# Elements that end a block of text.
BLOCK_TAGS = "p|div|br|li|ul|ol|h[1-6]|tr|td|th|table|section|article|blockquote|pre|dd|dt|figcaption|main|title"


def strip_tags(text: Column) -> Column:
    """Delete every '<' ... next '>' span; an unmatched '<' and what follows stay."""
    return F.regexp_replace(text, r"<[^>]*>", "")


@pandas_udf(StringType())
def decode_entities(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: _html.unescape(t) if isinstance(t, str) else t)


def _drop_elements(doc: Column) -> Column:
    doc = F.regexp_replace(doc, r"(?s)<!--.*?(?:-->|\z)", " ")
    doc = F.regexp_replace(doc, rf"(?i)<(?:{'|'.join(DROPPED_ELEMENTS)})\b[^>]*/>", " ")
    for tag in DROPPED_ELEMENTS:
        # Only the raw text of scripts and styles runs to the page's end when unclosed.
        end = r"|\z" if tag in ("script", "style") else ""
        doc = F.regexp_replace(doc, rf"(?is)<{tag}\b[^>]*>.*?(?:</{tag}\s*>{end})", " ")
    return doc


def readable_text(html: Column) -> Column:
    """The visible text of a page: article body if any, else body, else the document.

    Blocks are separated by newlines; runs of blanks collapse to one; entities decoded.
    """
    doc = _drop_elements(html)
    article = F.regexp_extract(doc, r"(?is)<article\b[^>]*>(.*?)(?:</article\s*>|\z)", 1)
    body = F.regexp_extract(doc, r"(?is)<body\b[^>]*>(.*?)(?:</body\s*>|\z)", 1)
    main = F.when(F.trim(strip_tags(article)) != "", article).when(body != "", body).otherwise(doc)
    blocks = F.regexp_replace(main, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n")
    text = F.regexp_replace(blocks, r"<[^>]*>", " ")
    text = F.when(text.contains("&"), decode_entities(text)).otherwise(text)
    text = F.regexp_replace(text, r"[ \t\f\r\u00a0]+", " ")
    text = F.regexp_replace(text, r" ?\n[ \n]*", "\n")
    return F.trim(text)
