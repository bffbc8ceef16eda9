"""Labelled pages for training: invented texts in layouts that are common on the web.

Each page is composed from a frame for the article and from parts around it, under the tag and
class names that sites use for them, so its main text is known.
"""

from __future__ import annotations

import random

# Where articles stand, and what stands around them, as start tags.
ARTICLES = ["<article>", "<main><article>", '<main>', '<div class="content">', '<div id="content"><div class="post">',
            '<div class="article-body">', '<section class="entry-content">', '<div class="main"><div class="text">',
            '<div class="story">', '<div id="main-content">', '<div role="main">', "<div>", ""]
MENUS = ["<nav>", '<div class="menu">', '<div id="navigation">', '<ul class="nav">', '<div class="breadcrumbs">',
         '<div role="navigation">', '<div class="pagination">', '<div class="tags">', "<menu>"]
HEADERS = ["<header>", '<div id="header">', '<div class="site-header">', '<div class="masthead">', '<div role="banner">',
           '<div class="top-bar">', '<div class="logo">']
FOOTERS = ["<footer>", '<div id="footer">', '<div class="site-footer">', '<div class="copyright">', '<div role="contentinfo">',
           '<div class="legal">', '<div class="bottom">']
SIDEBARS = ["<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">', '<div class="related">',
            '<div class="recommended">', '<div role="complementary">', '<section class="newsletter">', '<div class="share">',
            '<div class="social">', '<div class="promo">', '<section class="related-posts">', '<div class="author-bio">']
NOTICES = ['<div class="cookie-banner">', '<div class="notice">', '<div id="cookie-consent">', '<div class="popup">',
           '<div class="modal">', '<div role="dialog">', '<div class="alert">', "<dialog>", '<div class="gdpr">',
           '<div role="alert">', '<div class="subscribe">', '<div class="overlay">', '<div class="banner">']
ADVERTS = ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">',
           '<div class="sponsored">', '<div id="ad-top">', '<section class="sponsor">', '<div class="ad-slot">']
COMMENTS = ['<div class="comments">', '<section id="comments">', '<ol class="comment-list">', '<div class="comment">',
            '<div class="replies">', '<div id="disqus">', '<div class="discussion">', '<section class="comments-area">',
            '<div class="user-comments">', '<div class="responses">', '<section class="reviews">']
FORMS = ["<form>", '<form class="search">', '<form id="login">', '<div class="search-box"><form>']
SYLLABLES = "ta ri no el sha mi ku ver don al pe isk uno gra".split()


def end_tags(start: str) -> str:
    return "".join(f"</{part.split()[0].strip('<>')}>" for part in reversed(start.split("<")[1:]))


def labelled_pages(count: int = 500, seed: int = 3) -> list[tuple[str, str]]:
    """``count`` pages as (html, main text with one line per block)."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        n = round(least * (most / least) ** rng.random())
        text = " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)).capitalize()
        return text + rng.choice(["", ".", ".", ".", "!", "***", "?"])

    def around(starts: list[str]) -> str:
        """A part that is no main text: a list of links, a few lines, or paragraphs."""
        start = rng.choice(starts)
        style = rng.random()
        if style < 0.35 or start in MENUS and style < 0.8:
            body = "<ul>" + "".join(f'<li><a href="/x">{words(1, 5)}</a></li>' for _ in range(rng.randint(1, 8))) + "</ul>"
        elif style < 0.7:
            body = words(1, 40)
        else:
            body = "".join(f"<p>{words(2, 80)}</p>" for _ in range(rng.randint(1, 5)))
        if starts is FOOTERS and rng.random() < 0.5:
            body = "&copy; " + body
        if starts is COMMENTS and rng.random() < 0.5:
            body = f"<h3>{words(1, 3)}</h3>" + "".join(f'<div class="comment"><p>{words(1, 60)}</p></div>' for _ in range(rng.randint(1, 5)))
        if starts is FORMS:
            body = f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button>"
        return start + body + end_tags(start)

    pages = []
    for _ in range(count):
        main: list[str] = []

        def block(tag: str, least: int, most: int) -> str:
            text = words(least, most)
            main.append(text)
            shown = text
            if rng.random() < 0.15 and " " in text:
                first, rest = text.split(" ", 1)
                shown = f'<a href="/y">{first}</a> {rest}'
            return f"<{tag}>{shown}</{tag}>"

        body = [block("h1", 2, 14)] if rng.random() < 0.85 else []
        for _ in range(rng.randint(1, 10)):
            kind = rng.random()
            if kind < 0.75:
                body.append(block("p", 1, 150))
            elif kind < 0.85:
                body.append(block(rng.choice(["h2", "h3"]), 1, 8))
            elif kind < 0.9:
                body.append(block("blockquote", 3, 40))
            elif kind < 0.95:
                body.append("<ul>" + "".join(block("li", 1, 20) for _ in range(rng.randint(2, 5))) + "</ul>")
            else:
                body.append("<table><tr>" + "".join(block("td", 1, 6) for _ in range(3)) + "</tr></table>")
            if rng.random() < 0.06:
                body.append(around(rng.choice([ADVERTS, SIDEBARS, NOTICES])))
        frame = rng.choice(ARTICLES)
        before = [around(p) for p in (NOTICES, HEADERS, MENUS, ADVERTS, FORMS, SIDEBARS) if rng.random() < 0.4]
        after = [around(p) for p in (COMMENTS, SIDEBARS, ADVERTS, FORMS, MENUS, NOTICES, FOOTERS) if rng.random() < 0.4]
        if rng.random() < 0.2 and after:
            body.append(after.pop(0))  # comments and the like may stand inside the article's frame
        pages.append((f"<html><body>{''.join(before)}{frame}{''.join(body)}{end_tags(frame)}{''.join(after)}</body></html>",
                      "\n".join(main)))
    return pages
