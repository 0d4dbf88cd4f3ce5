import random
import re

import pytest
from hireloom.llm.html_text import render

CASES = {
    "inline": (
        "a<b>b</b> <i> c\n d </i>e&amp;f&nbsp;g &lt; 1 < 2",
        "ab c d e&f g < 1 < 2",
    ),
    "blocks": (
        "<h1>T</h1>x<div>a</div><div>b<p>c<p>d</div>e",
        "T\n\nx\na\nb\n\nc\n\nd\n\ne",
    ),
    "breaks": ("<br>a<br>b<br><br>c<br><p>d</br>e", "a\nb\n\nc\n\nd\ne"),
    "stray end tags": ("a</p>b</div>c</td>d", "a\n\nbcd"),
    "misnested": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "preformatted": ("x<pre>\n  a  <b>b</b>\n\n c</pre>y", "x\n\n  a  b\n\n c\n\ny"),
    "not content": (
        "<!doctype html><head><title>t</title><script>a='</p>'</script><p>a<!-- <p>b -->c"
        "<template><p>d</template><noscript>e</noscript><img alt='f>g'>",
        "ac",
    ),
    "hidden": (
        "a<p hidden>b<p STYLE='Display : none'>c<p aria-hidden=true>d",
        "a\n\nd",
    ),
    "visibility": (
        "<div style=visibility:hidden>a<b style=visibility:visible>b</b></div>",
        "b",
    ),
    "style sheet": (
        "<i class='x ad'>a</i><i class=ad id=keep>b</i><i class=print>c</i><u>d</u>"
        "<style>#keep{display:inline} .ad,u{display:none}"
        "@media print{.print{display:none}}</style>",
        "bc",
    ),
    "compound selectors": (
        "<style>I.x.y, .z:hover, .z + i{display:none}</style>"
        "<i class='y x'>a</i><b class='x y'>b</b><i class='x z'>c</i>",
        "bc",
    ),
    "ancestors": (
        "<style>body .menu i, .tip > u b{display:none} #on i{display:inline}</style>"
        "<a class=menu><b><i>a</i></b><b id=on><i>b</i></b></a><i>c</i>"
        "<a class=tip><u><s><u><b>d</b></u></s></u><s><u><b>e</b></u></s></a>",
        "bce",
    ),
    "attribute selectors": (
        "<style>[DATA-ad], i[aria-hidden = 'true']{display:none} b[hidden]{display:inline}</style>"
        "<i data-ad>a</i><i aria-hidden=true>b</i><i aria-hidden=false>c</i><b hidden>d</b>",
        "cd",
    ),
    "negation and any child": (
        "<style>.tab:not(.on), u > *{display:none} .tab{display:inline}</style>"
        "<i class=tab>a</i><i class='tab on'>b</i><u>c<b>d</b></u>",
        "bc",
    ),
    "unknown selectors hide nothing": (
        "<style>p:is(.x, i, .y), i[title^=a], i::after, u{display:none}</style>"
        "<i title=a>a</i><u>b</u>",
        "a",
    ),
    "classes of the page": (
        "<html class=no-js><style>body, .no-js i, body.home > b, .away u{display:none}</style>"
        "<body class=home><body class=away><i>a</i><b>b</b><u>c</u>",
        "c",
    ),
    "media": (
        "<style media='print, Screen'>i{display:none}</style>"
        "<style media=print>s{display:none}</style>"
        "<style>@media only screen{b{display:none} @media (max-width:9em){u{display:none}}}</style>"
        "<i>a</i><b>b</b><u>c</u><s>d</s>",
        "cd",
    ),
    "unfinished and unused style sheets": (
        "<style>@media print{</style><style>i{display:none}</style>"
        "<template><style>b{display:none}</style></template><i>a</i><b>b</b>",
        "b",
    ),
    "priority": (
        "<style>i{display:none !important} b{display:none; display:inline}</style>"
        "<i style=display:inline>a</i><b>b</b>",
        "b",
    ),
    "inherit": (
        "<p style=visibility:hidden><b style=visibility:inherit>a</b></p>b",
        "b",
    ),
    "folded": (
        "<details><summary>a</summary>b</details><details open>c<dialog>d",
        "a\nc",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li hidden>x<li>d</ol><li>e</ul>f",
        "- a\n  9. b\n     c\n  10. d\n- e\n\nf",
    ),
    "reversed list": ("<ol reversed><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n6. c"),
    "lettered list": (
        "<ol type=a start=26><li>x<li>y<li value=0>z",
        "z. x\naa. y\n0. z",
    ),
    "roman list": (
        "<ol type=I start=1994><li>x<li type=i value=4>y",
        "MCMXCIV. x\niv. y",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d", "a\n  b\nc\n\n  d"),
    "table": (
        "<table>stray<caption>T<tfoot><tr><td>z<td>9"
        "<tbody><th>name<th>n<tr><td>日本<td>1<br>2</table>",
        "stray\n\nT\nname | n\n日本 | 1\n     | 2\nz    | 9",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>e<tr><td>b<td>c<td>d</table>",
        "a | wide cell | e\n  | b | c     | d",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<tr><td>c</table><td>d",
        "a | b | d\n  | c",
    ),
    "icons": ("a<svg><title/><path d='M0'/><title>tip</title></svg>b", "ab"),
    "cut off": ("a<p>b<a href='c", "a\n\nb"),
    "absurd numbers": (
        "&#" + "9" * 5_000 + ";<table><td colspan=99999999999>a",
        "�\n\na",
    ),
}


@pytest.mark.parametrize(("html", "text"), CASES.values(), ids=CASES)
def test_layout(html, text):
    assert render(html)[1] == text


def test_malformed_html_does_not_drop_or_duplicate_words():
    rng = random.Random(1)
    tags = "p div b a ul ol li dl dd table caption colgroup col thead tr td h1 pre br select option"
    for _ in range(1_500):
        sampled_tags = rng.choices(tags.split(), k=rng.choice([8, 30, 400]))
        fragments = [
            f"<{rng.choice(['', '', '/'])}{tag}>" + rng.choice(["", f"w{n};"])
            for n, tag in enumerate(sampled_tags)
        ]
        html = "".join(fragments)
        assert sorted(re.findall(r"w\d+;", render(html)[1])) == sorted(
            re.findall(r"w\d+;", html)
        )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><tbody><tr><td>"]
)
def test_handles_deeply_nested_tags(opening):
    assert render(f"{opening}x" * 3_000)[1].count("x") == 3_000


@pytest.mark.parametrize("opening", ["<div>", "<font>"])
@pytest.mark.parametrize(
    "case", ["visibility", "ancestors", "folded", "lists", "table"]
)
def test_unclosed_tags_do_not_affect_subsequent_layout(opening, case):
    html, text = CASES[case]
    assert render(opening * 3_000 + "<div hidden><b>unseen</b></div>" + html)[1] == text


def test_deeply_nested_list_keeps_markers_and_indentation():
    lines = render("<ul><li><b>x</b>" * 500)[1].split("\n")
    assert lines == ["  " * level + "- x" for level in range(500)]


def test_tolerates_malformed_css():
    rng = random.Random(1)
    css_tokens = "{ } { } display:none ; , > * . # [ ] = ' ( ) :not( @media screen /* */ i x".split()
    for _ in range(3_000):
        css = "".join(rng.choices([*css_tokens, " "], k=rng.randrange(40)))
        assert render(f"<style>{css}</style>a<i class=x>b</i>")[1] in (
            "a",
            "ab",
            "a\nb",
        )
