"""Main text of made-up pages in layouts that the training pages don't have."""

import itertools

import numpy as np

from feedframe.llm.main_text import extracted_pages, main_text, marginals

P = "Sentence after sentence of an article that somebody wrote, long enough to be one. And another."


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    for _ in range(20):
        n = 7
        parents = [0, *(int(rng.integers(0, i)) for i in range(1, n))]
        local, agree = rng.normal(0, 2, n), rng.uniform(0.5, 9, (2, 2))
        edge = agree / agree.sum(1, keepdims=True)
        total = np.zeros((n, 2))
        for state in itertools.product((0, 1), repeat=n):
            weight = np.exp(local @ np.array(state)) * np.prod([edge[state[parents[i]], state[i]] for i in range(1, n)])
            for i, s in enumerate(state):
                total[i, s] += weight
        assert np.allclose(marginals(local, parents, agree), total[:, 1] / total.sum(1))


def test_layouts():
    body = f"<h1>Head &amp; tail</h1><p><b>Lead.<br><p>{P}\n\n {P}</p><p>The.</p>"
    want = f"Head & tail\nLead.\n{P} {P}\nThe."
    menu = "<nav><ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul></nav>"
    for page in (
        f"<html><head><title>x</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{menu}<!-- ad --><div class='ad'>{P}</div><article>{body}</article><footer>&copy; x {P}</footer>",
        f"<body><header><h2>Site</h2>{menu}</header><main><article>{body}</article></main><aside><p>{P}</p></aside><footer><p>{P}</p></footer></body>",
        f"<body><div class='cookie-banner'><p>{P}</p></div><article>{body}<script>x<y</script></article><section id='comments'><h2>Comments</h2><p>{P}</p></section></body>",
        f"<body><div class='sidebar'><p>{P}</p></div><article class='story'>{body}<div class='comments'><p>{P}</p></div><form><p>Sign up</p></form></article></body>",
    ):
        assert main_text(page) == want, page


def test_odd_pages(spark):
    pages = [(1, None, None), (2, "u", ""), (3, "u", "<"), (4, "u", "<article"), (5, "u", "<article><p>a &lt; b &am"), (6, "u", "</p></div>")]
    got = {r.page_id: r for r in extracted_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(got) == 6 and got[1].text == "" and got[5].text == "a < b &am" and got[5].n_chars == 9
    assert extracted_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_formula_in_a_sentence():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn></math>"
    assert main_text(f"<body><article><p>{P} So {formula} holds.</p><p>{P}</p></article></body>") == f"{P} So x=2 holds.\n{P}"
