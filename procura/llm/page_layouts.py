"""Labelled page layouts that the extraction of main texts learns from.

``data-main`` marks the main text and ``data-other`` what stands inside it without belonging to it.  The slots are
filled with text of the pages at hand: {t} a title, {p} paragraphs, {q} one paragraph, {s} a short text, {m} menu links.
"""

LAYOUTS = [
    '<nav><ul>{m}</ul></nav><div class="ad">{s}</div><article data-main><h1>{t}</h1>{p}</article><footer>{s}</footer>',
    '<header><a href="/">{s}</a><nav>{m}</nav></header><main data-main><h1>{t}</h1>{p}</main><aside>{s}<ul>{m}</ul></aside><footer>{s}</footer>',
    '<div class="cookie-notice"><p>{q}</p><button>{s}</button></div><div id="menu"><ul>{m}</ul></div><div class="post-content" data-main>'
    '<h1>{t}</h1>{p}</div><div id="footer"><p>{s}</p></div>',
    '<header class="site-header"><h2>{s}</h2></header><div class="wrapper"><div class="content" data-main><h2>{t}</h2>{p}<ul><li>{q}</li><li>{s}</li></ul>'
    '{p}</div><div class="sidebar"><h3>{s}</h3><p>{q}</p><ul>{m}</ul></div></div>',
    '<nav class="navbar">{m}</nav><article data-main><h1>{t}</h1>{p}<aside class="related" data-other><h3>{s}</h3><ul>{m}</ul></aside>{p}</article>'
    '<section id="comments"><h3>{s}</h3><div class="comment"><p>{q}</p></div><div class="comment">{p}</div></section><footer>{s}</footer>',
    '<form action="/search"><label>{s}</label><p>{s}</p></form><div class="story-body" data-main><h1>{t}</h1><p>{s}</p>{p}'
    '<div class="advert" data-other><p>{q}</p></div>{p}</div><div class="footer">{s}</div>',
    '<h1>{s}</h1><div class="breadcrumb">{m}</div><section data-main><h2>{t}</h2>{p}<h3>{s}</h3>{p}<blockquote><p>{q}</p></blockquote></section>'
    '<section class="newsletter"><h3>{s}</h3><p>{q}</p><form><p>{s}</p></form></section><footer><ul>{m}</ul><p>{s}</p></footer>',
    '<article data-main><h1>{t}</h1>{p}<form data-other><p>{q}</p></form><div class="share" data-other>{m}</div><p>{s}</p>'
    '<footer data-other><p>{s}</p></footer></article><div class="comments"><article class="comment"><p>{q}</p></article><article class="comment">{p}</article></div>',
    '<table><tr><td class="menu">{m}</td><td data-main><h1>{t}</h1>{p}<table><tr><th>{s}</th><td>{s}</td></tr></table></td></tr></table><div>{s}</div>',
    '<div class="alert"><p>{q}</p></div><main data-main><article><h1>{t}</h1><div class="notice" data-other>{s}</div><p>{s}</p>{p}</article></main>'
    '<aside><p>{q}</p><div class="ad"><p>{q}</p></div></aside><footer><p>{q}</p></footer>',
    '<div role="banner"><p>{s}</p></div><div role="navigation"><ul>{m}</ul></div><div role="main" data-main><h1>{t}</h1><div><div>{p}</div></div>'
    '<figure><figcaption>{s}</figcaption></figure></div><div role="complementary"><p>{q}</p></div><div role="contentinfo"><p>{s}</p></div>',
    '<div class="sponsored"><h4>{s}</h4><p>{q}</p></div><article data-main><h1>{t}</h1><p>{q}</p></article><ol class="comment-list"><li><p>{q}</p></li><li>{s}</li></ol>',
    '<nav><ul>{m}</ul></nav><div class="page"><div data-main><h1>{t}</h1>{p}</div><div>{m}</div></div><footer><p>{q}</p></footer>',
    '<div class="top">{m}</div><article class="article" data-main><h1>{t}</h1><p>{s}</p><p>{s}</p><nav data-other>{m}</nav><p>{s}</p></article><aside><h2>{s}</h2>{p}</aside>',
    '<article data-main><header data-other><p>{s}</p></header><p>{s}</p><form data-other><p>{q}</p></form><div class="ad" data-other>{s}</div><p>{s}</p></article>',
    '<div class="entry" data-main><h2>{t}</h2><p>{s}</p></div><div class="sidebar"><p>{q}</p></div><div class="reply"><p>{q}</p></div>',
    '<h1 data-main>{t}</h1><div data-main>{p}</div><p data-main>{q}</p><footer>{s}</footer>',
]
