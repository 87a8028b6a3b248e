"""Handwritten HTML pages that test how the extractor generalises beyond its training layouts.

All pages are synthetic. Each template renders the same article.
"""

TITLE = "River town opens its first tram line"
PARAGRAPHS = (
    "After six years of building, the first tram left the depot on Monday morning with the mayor"
    " and two school classes on board, and reached the harbour eleven minutes late.",
    "Nobody minded.",
    "The line has fourteen stops and is expected to carry nine thousand people a day, which would"
    " take a fifth of the cars off the old bridge, according to the council.",
)
MAIN_TEXT = "\n\n".join([TITLE, *PARAGRAPHS])

_TEMPLATE_FIELDS = {
    "title": TITLE,
    "body": "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS),
    "p": PARAGRAPHS,
    "links": "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>",
    "talk": "I have lived here for thirty years and never thought that I would see it. "
    * 4,
}
_TEMPLATES = (
    "<header><h1>The Daily</h1>{links}</header><main><article><h1>{title}</h1>{body}</article>"
    "<section id=comments><h2>3 comments</h2><article><p>{talk}</article><article><p>{talk}"
    "</article></section></main><aside><p>{talk}</aside><footer><p>Imprint and contact</footer>",
    "<div id=top>{links}</div><div class=cookie-notice>This site stores data on your device."
    "<button>Accept</button></div><div id=content><h1>{title}</h1>{body}</div>"
    "<div class=comments><div class=comment><b>ann</b><p>{talk}</div></div><div id=foot>2024</div>",
    "<table><tr><td colspan=2><a href=/>The Daily</a><tr><td>{links}<td><h2>{title}</h2>{body}"
    "<tr><td colspan=2>&copy; 1999 The Daily</table>",
    "<div class=x1>{links}</div><div class=x2><div class=x3><h1>{title}</h1>{body}</div>"
    "<div class=x4><h3>Most read</h3>{links}</div></div><div class=x5>All rights reserved.</div>",
    "<article><header><h1>{title}</h1></header><p>{p[0]}<div class='ad-slot'>Buy two, pay for one."
    "</div><p>{p[1]}<aside>Read more: trams abroad</aside><p>{p[2]}<form><label>Mail</label><input>"
    "</form><div class=comments><p>{talk}<p>{talk}</div><footer>Filed under traffic</footer>",
    "<h1>{title}</h1>{body}",
    "<nav>{links}</nav><h1>{title}</h1>{body}<footer>Made with care in River town.</footer>",
    "<form id=all><div class='layout has-sidebar'><div class=post><h1 class=title>{title}</h1>"
    "<div class=entry-content>{body}</div><div class=share>Tell a friend</div></div>"
    "<div id=sidebar><p>{talk}</div></div></form>",
    "<main><h1>{title}</h1><section><p>{p[0]}<p>{p[1]}</section><section><p>{p[2]}</section></main>"
    "<div role=dialog><p>Would you like to hear from us every week?</div>",
    "<div>{links}</div><div><h1>{title}</h1><div>{p[0]}</div><div>{p[1]}</div><div>{p[2]}</div>"
    "</div><div><h3>Comments</h3><div><a href=/u>bob</a><p>{talk}</div><div><a href=/u>eve</a>"
    "<p>{talk}</div></div>",
    "<div role=banner><h1>The Daily</h1></div><div role=main><div role=article><h2>{title}</h2>"
    "{body}</div></div><div role=complementary><p>{talk}</div><div role=contentinfo>Contact</div>",
    "<site-header><p>News from the river</p></site-header><story-view><h1>{title}</h1>{body}"
    "</story-view><comment-list><p>{talk}</p><p>{talk}</p></comment-list><site-footer>Contact us"
    "</site-footer>",
    "<article><h1>{title}</h1><p>{p[0]}</p><span class=ad>Buy two, pay for one.</span><p>{p[1]}</p>"
    "<ins class=sponsored>The best mattress in town.</ins><p>{p[2]}</p></article>",
    "<div class=content-sidebar-wrap><div class='post tag-social category-top comments-open'>"
    "<h1>{title}</h1>{body}</div><div class=sidebar-content><p>{talk}</div></div>",
    "<article><h1>{title}</h1>{body}</article><div class=sidebar-content><p>{talk}<p>{talk}</div>",
    "<main><header><h1>{title}</h1></header>{body}</main><div id=comments><h1>Readers say</h1>"
    "<p>{talk}<p>{talk}<p>{talk}</div>",
)
PAGES = [template.format(**_TEMPLATE_FIELDS) for template in _TEMPLATES]

_PROSE = " ".join([PARAGRAPHS[0], PARAGRAPHS[2]] * 2)
_START = f"<h1>{TITLE}</h1><p>{_PROSE}</p>"
_STARTED = f"{TITLE}\n\n{_PROSE}"

# Pages with minimal or misleading markup, mapped to their expected main text.
HARD_PAGES = {
    _PROSE: _PROSE,
    **{
        f"<{tag}>{_PROSE}</{tag}>": _PROSE
        for tag in ("article", "main", "div", "p", "section")
    },
    f"<html><body><p>{_PROSE}</p></body></html>": _PROSE,
    f"<nav>{_TEMPLATE_FIELDS['links']}</nav><article>{_PROSE}</article><footer>Contact</footer>": _PROSE,
    f"<article>{TITLE}<br>{_PROSE}<br></article>": f"{TITLE} {_PROSE}",
    f"<article>{TITLE}<br> <br>{_PROSE}</article>": _STARTED,
    "<article>Nobody minded.</article>": "Nobody minded.",
    f"<nav>{_TEMPLATE_FIELDS['links']}</nav><footer>All rights reserved.</footer>": "",
    f"<svg><title/></svg><article>{_START}</article>": _STARTED,
    f"<!-- old --!><article>{_START}</article>": _STARTED,
    **{
        f"<article>{_START}<div class={css_class}><p>{_TEMPLATE_FIELDS['talk']}</p></div></article>": _STARTED
        for css_class in ("kommentare", "publicidad", "commentaires", "werbung")
    },
    f"<article>{_START}<section id=comments><h2>Comments</h2><p>{_TEMPLATE_FIELDS['talk']}": _STARTED,
    f"<article>{_START}<p>Nobody <span class=ad>Buy two!</span> <i class=top>minded</i>.</p>": (
        f"{_STARTED}\n\nNobody minded."
    ),
    f"<article>{_START}<pre>go() <span class=comment># now</span></pre></article>": (
        f"{_STARTED}\n\ngo() # now"
    ),
    **{
        f"<{tag}>{_START}{template.format(heading.lower().replace(' ', '-'), heading)}<p>{_PROSE}": (
            f"{_STARTED}\n\n{heading}\n\n{_PROSE}"
        )
        for tag in ("article", "main")
        for template in (
            "<section id={}><h2>{}</h2>",
            "<div id={}><h2>{}</h2>",
            "<h2 id={}>{}</h2>",
        )
        for heading in ("Discussion", "Related work", "Side effects", "Privacy")
    },
    f"<article>{_START}<section id=discussion><p>{_PROSE}": f"{_STARTED}\n\n{_PROSE}",
}
