"""Labelled pages for the main-text model, put together from parts; all texts are made up for training.

Elements marked ``keep`` hold the article, those marked ``drop`` do not; others are like the element around them.
"""

from __future__ import annotations

ARTICLES = [
    """<h1>The river rose</h1><p>Water reached the <b>old bridge</b> at noon, and the town closed it to all traffic until the engineers had looked at the piers.<br>
    <p>No one was hurt.</p><p>Rain is to stop on Friday, said the mayor, who had spent the night on the wall with forty helpers and a great many sacks of sand.</p>""",
    """<h1>Bread</h1><p>Mix flour and water.</p><ul><li>500 g flour</li><li>a little salt</li><li>water, as warm as your hand</li></ul>
    <blockquote>Patience makes bread.</blockquote><p>Let the dough rest overnight in a cool place, then fold it twice and bake it in a pot that has become very hot.</p>""",
    """<h2>Moving house</h2><div>First, make a list of all that you own.</div><p>Then sell half of it. You will not miss it, and the van will be smaller.</p>
    <ol><li>Wrap the plates.</li><li>Mark every box on two sides, so that you can still read what is in it once they stand in a pile.</li></ol>""",
    """<h2>Stars</h2><p>Yes.</p><p>They are far away.</p><pre>ls -l stars</pre><table><tr><th>Name</th><td>Vega</td></tr><tr><th>Colour</th><td>white</td></tr></table>
    <p>On a clear night you can see some three thousand of them without a glass, if you let your eyes get used to the dark for a quarter of an hour.</p>""",
    """<header><h1>Two days in the hills</h1></header><section><h2>Day one</h2><p>We walked.</p></section><section><h2>Day two</h2><p>We walked back, more slowly,
    and ate all the cheese that was left.</p><figure><figcaption>The hut at dawn</figcaption></figure></section>""",
    """<h1>On short words</h1><p>Go.</p><p>Stop. Look! Is it <a href="/r">red</a>?</p><p>Then wait.</p><h3>Why</h3><p>Short words are clear.</p>""",
    """<div><div><p>The council voted on Tuesday to keep the library open on Sundays, after more than nine hundred readers had signed a letter.</p></div>
    <div><p>The vote was close.</p><p>It will cost the town <a href="/b">about as much</a> as a new lamp post each month, and the doors open at ten.</p></div></div>""",
]

#: Where the article stands on the page.
PLACES = [
    "<article keep>{}</article>", "<main keep>{}</main>", '<div id="content" class="content" keep>{}</div>', '<div class="story" keep><div>{}</div></div>',
    '<div role="main" keep>{}</div>', '<div class="page"><div class="post" keep>{}</div></div>', '<div><div keep>{}</div></div>', "{}",
    '<main><article class="entry" keep>{}</article></main>', '<table><tr><td keep>{}</td></tr></table>', '<section class="article body" keep>{}</section>',
    "<center keep>{}</center>", '<div class="text" keep>{}</div>',
]

#: What stands inside the element that holds the article without being part of it.
INSIDE = [
    "", '<aside class="ad" drop>Boots at half price</aside>', "",
    """<section id="comments" class="comments" drop><h2>3 comments</h2><p>I tried this and it was great, thank you so much for writing it all down!</p><p>Mine burnt.</p></section>""",
    """<div class="newsletter signup" drop><p>Get our best stories by mail every Monday.</p><form><input name=mail></form></div>""",
    """<div class="comment-list" drop><div class="comment"><p>First!</p></div><div class="comment"><p>I do not agree with a word of this article, and I have lived here
    for thirty years, so I should know.</p></div></div>""",
    """<div class="share social" drop><a href="#">Share</a><a href="#">Tweet</a></div><div class="related" drop><h3>Read next</h3><ul><li><a href="/1">Soup for winter</a></li></ul></div>""",
    "", """<ol class="comment-thread" drop><li><p>Thanks, this helped.</p></li><li><p>Did anybody try it with rye? I would like to know how long it takes.</p></li></ol>""",
]

#: What comes before the article and after it.
AROUND = [
    ("""<nav drop><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><div class="ad" drop>Buy two, pay one.</div>""",
     "<footer drop>&copy; The Paper, all rights reserved</footer>"),
    ("""<header drop><a href="/">The Daily</a><form><input name=q></form></header>""",
     """<aside class="related" drop><h3>Read next</h3><ul><li><a href="/1">Soup for winter</a></li><li><a href="/2">Ten cakes</a></li></ul></aside>
     <section id="comments" class="comments" drop><h2>2 comments</h2><p>So true.</p><p>I read this to my children and they asked for more of it at once.</p></section>
     <footer drop><p>Contact us</p></footer>"""),
    ("""<div id="cookie-notice" class="cookie notice banner consent" drop><p>We use cookies to improve this site. By going on you accept that we and our partners keep data on your device.</p></div>
     <div class="menu" drop><a href="/a">Start</a> <a href="/b">About</a></div>""",
     """<div class="sidebar" drop><p>Newsletter: sign up today</p><form><label>Your mail</label><input></form></div><div class="footer" drop>Imprint</div>"""),
    ("""<div class="header" drop><h1>My site</h1></div><ul class="nav navigation" drop><li><a href="/x">Shop</a></li><li><a href="/y">Help</a></li></ul>""",
     """<div class="advert sponsored promo" drop>Cheap flights to the sun.</div><div id="footer" drop><p>2020 Knife Shop. Prices include tax.</p></div>"""),
    ("""<nav class="breadcrumb" drop><a href="/">Home</a> / <a href="/t">Travel</a></nav>""",
     """<div class="popup modal subscribe" drop><p>Subscribe now for one euro a week.</p></div>
     <footer drop><ul><li><a href="/i">Imprint</a></li><li><a href="/p">Privacy</a></li></ul><p>All texts may be quoted with a link to the page that they come from.</p></footer>"""),
    ("""<ul drop><li><a href="/1">One</a></li><li><a href="/2">Two</a></li><li><a href="/3">Three</a></li></ul>""",
     """<form class="login" drop><p>Log in to your account</p></form><aside drop><h4>Popular</h4><p>The ten best pans of the year, tested by us</p></aside>"""),
    ("", """<div drop><a href="/p">Older</a> <a href="/n">Newer</a></div>"""),
    ("""<p drop><a href="/">Start</a></p>""", """<hr><p drop><a href="/">Up</a></p>"""),
]


def examples() -> list[str]:
    """Each place with several articles and surroundings; an article without a place of its own stands in the body."""
    pages = []
    for number in range(2 * len(PLACES) * len(AROUND)):
        place, (before, after) = PLACES[number % len(PLACES)], AROUND[number % len(AROUND)]
        article = ARTICLES[(number + number // len(AROUND)) % len(ARTICLES)] + INSIDE[number % len(INSIDE)]
        pages.append(f"<html><body{' keep' if place == '{}' else ''}>{before}{place.format(article)}{after}</body></html>")
    return pages
