"""Page layouts labelled by hand, from which the extraction of main text learns names and places.

``data-part="main"`` marks the main text and ``"other"`` what does not belong to it inside.
Texts are invented: LONG, MID and SHORT stand for a paragraph, a sentence and a few words.
"""

LAYOUTS = (
    """<body><header class="site-header"><a href="/">SHORT</a><nav class="menu"><ul><li><a>SHORT</a><li><a>SHORT</a><li><a>SHORT</a></ul></nav></header>
    <div class="wrapper"><div class="post-content" data-part="main"><h1>SHORT</h1><p>LONG<p>MID<h2>SHORT</h2><p>LONG<p>SHORT</p>
    <div class="advert" data-part="other"><p>MID</p></div><p>LONG<ul><li>MID<li>SHORT</ul></div>
    <div id="comments"><h3>SHORT</h3><div class="comment"><b>SHORT</b><p>MID</p></div><div class="comment"><b>SHORT</b><p>LONG</p></div></div></div>
    <aside class="sidebar"><h3>SHORT</h3><ul><li><a>SHORT</a><li><a>MID</a></ul></aside><footer><p>SHORT</p><a>SHORT</a></footer></body>""",
    """<body><header><h1>SHORT</h1><nav><a>SHORT</a><a>SHORT</a></nav></header>
    <div id="cookie-notice"><p>MID</p><button>SHORT</button></div><div id="top-menu"><a>SHORT</a> <a>SHORT</a> <a>SHORT</a></div>
    <main data-part="main"><header><h1>SHORT</h1></header><p>LONG</p><blockquote>MID</blockquote><p>MID</p><figure><figcaption>SHORT</figcaption></figure>
    <p>LONG</p><aside data-part="other"><h4>SHORT</h4><p>MID</p></aside><form class="newsletter" data-part="other"><label>SHORT</label><p>MID</p></form><p>MID</p></main>
    <section class="comments"><ol><li><p>MID</p><li><p>MID</p><li><p>LONG</p></ol><form><label>SHORT</label></form></section>
    <div class="footer"><ul><li><a>SHORT</a><li><a>SHORT</a></ul><p>SHORT</p></div></body>""",
    """<body><div class="banner">MID</div><div class="breadcrumb"><a>SHORT</a> <a>SHORT</a></div><table><tr><td class="nav"><a>SHORT</a><br><a>SHORT</a></td>
    <td class="story" data-part="main"><h1>SHORT</h1>LONG<p>LONG<p>MID<table><tr><th>SHORT<th>SHORT<tr><td>SHORT<td>SHORT</table></td></tr></table>
    <div class="copyright">SHORT</div></body>""",
    """<body data-part="main"><h1>SHORT</h1><p>LONG<p>MID<p>LONG<p>SHORT<pre>MID</pre></body>""",
    """<body><nav><a>SHORT</a><a>SHORT</a></nav><div><div data-part="main"><h1>SHORT</h1><div>LONG</div><div>LONG</div><div>MID</div><div>SHORT</div></div>
    <div class="related"><h3>SHORT</h3><a>MID</a><p>MID</p><a>MID</a></div><div class="share"><a>SHORT</a><a>SHORT</a></div></div>
    <div class="popup"><h2>SHORT</h2><p>MID</p><form><p>SHORT</p></form></div></body>""",
    """<body><header><h1>SHORT</h1><p>SHORT</p></header><div role="navigation"><ul><li><a>SHORT</a><li><a>SHORT</a></ul></div>
    <article data-part="main"><h2>SHORT</h2><p>LONG</p><div class="ad" data-part="other">MID</div><p>LONG</p><h3>SHORT</h3><p>SHORT</p><ol><li>MID<li>MID</ol>
    <section class="comments" data-part="other"><h3>SHORT</h3><article><p>LONG</p></article><article><p>MID</p></article><p>MID</p></section>
    <div class="share" data-part="other"><a>SHORT</a></div><footer data-part="other"><a>SHORT</a><p>SHORT</p></footer></article>
    <aside><div class="widget"><p>MID</p></div><div class="promo"><p>MID</p></div></aside><footer><div>SHORT</div></footer></body>""",
    """<body><header><h1>SHORT</h1><nav><a>SHORT</a><a>SHORT</a></nav></header>
    <div class="alert notice">MID</div><div class="login-form"><form><p>SHORT</p><label>SHORT</label></form></div>
    <div class="main-text" data-part="main"><h1>SHORT</h1><section><h2>SHORT</h2><p>LONG</p><p>LONG</p></section><section><h2>SHORT</h2><p>MID</p>
    <dl><dt>SHORT<dd>MID</dl></section><nav class="pagination" data-part="other"><a>SHORT</a><a>SHORT</a></nav></div>
    <div class="replies"><div><p>LONG</p></div><div><p>MID</p><p>MID</p></div></div><div class="legal"><p>MID</p></div></body>""",
)
FILLERS = {
    "LONG": "A paragraph of the main text goes on for several sentences, each with words of its own. " * 4,
    "MID": "One sentence of about a dozen words stands here for a text of middle length.",
    "SHORT": "Few words",
}
