"""Short example pages whose blocks are labelled: those inside an element marked ``keep`` are main text.

All pages are made up. ``{40}`` stands for 40 words. Between them they show the
usual layouts: with and without telling tags or names, short and long blocks
on both sides, and furniture before, inside and after the article.
"""

PAGES = [
    # An article element among menus, an advert and a footer; short paragraphs and a title.
    '<nav><ul><li><a>{1}</a><li><a>{1}</a><li><a>{2}</a></ul></nav><div class="ad">{9}</div><article keep><h1>{8}</h1><p>{70}<p>{2}<p>{1}'
    '<p>{45}</article><footer>{10}</footer>',
    '<nav><a>{1}</a> <a>{1}</a></nav><div class="ad">{20}</div><article keep><h1>{3}</h1><p>{4}</article><footer>{12}</footer>',
    '<header>{3}<nav><a>{2}</a></nav></header><main keep><h1>{6}</h1><p>{120}</p><ul><li>{5}<li>{9}<li><a>{3}</a></ul><p>{30}</p></main>'
    '<aside><h3>{2}</h3><p>{40}</p></aside><footer><p>{25}</p><a>{1}</a></footer>',
    # Furniture inside the article.
    '<article><h1 keep>{9}</h1><p keep>{60}</p><aside>{18}</aside><div class="advertisement">{35}</div><p keep>{80}</p>'
    '<form><label>{4}</label></form><p keep>{6}</p><div class="share"><a>{1}</a><a>{1}</a></div></article>'
    '<section id="comments"><h2>{2}</h2><p>{50}</p><p>{90}</p><p>{3}</p></section>',
    '<article><header keep><h1>{7}</h1><p>{3}</p></header><div keep><p>{33}</p><p><a>{4}</a></p><h2>{3}</h2><p>{55}</p></div>'
    '<footer>{14}</footer></article><div class="cookie-notice"><p>{30}</p><a>{2}</a></div>',
    # Names of elements instead of tags.
    '<div id="header">{4}</div><div class="menu"><a>{1}</a><a>{1}</a></div><div class="content" keep><h1>{5}</h1><p>{90}</p><p>{3}</p></div>'
    '<div class="sidebar"><p>{60}</p><p>{5}</p></div><div id="footer">{20}</div>',
    '<div class="banner">{25}</div><div class="post" keep><h2>{10}</h2>{150}<br>{40}<br>{8}</div><div class="comments"><p>{70}</p></div>',
    '<div class="newsletter"><h3>{4}</h3><p>{22}</p></div><div class="entry-content" keep><p>{12}</p><p>{200}</p></div>'
    '<div class="related"><a>{8}</a><a>{9}</a></div>',
    # Nothing but the text itself tells.
    '<div><a>{1}</a> <a>{1}</a> <a>{2}</a></div><div keep><h1>{7}</h1><p>{65}</p><p>{48}</p><p>{80}</p></div><div>{6}</div>',
    '<table><tr><td><a>{2}</a><td><a>{2}</a></table><p keep>{90}</p><p keep>{110}</p><p keep>{40}</p><p>{5}</p><a>{3}</a>',
    '<div><a>{3}</a></div><div><a>{2}</a></div><h1 keep>{6}</h1><div keep>{300}</div><div>{4} <a>{3}</a></div>',
    '<p><a>{1}</a> | <a>{1}</a></p><h1 keep>{5}</h1><p keep>{30}</p><p keep>{25}</p><p keep>{14}</p><p keep>{60}</p><p>{3}</p><p><a>{5}</a></p>',
    '<div><a>{1}</a></div><div keep><p>{100}</p><p>{16}</p></div><div><a>{1}</a></div>',
    '<p keep>{80}</p><p keep>{11}</p><p><a>{2}</a></p>',
    '<h1 keep>{4}</h1><p keep>{20}</p>',
    '<p keep>{35}</p>',
    '<p keep>{12}</p>',
    '<p keep>{25}</p><p keep>{18}</p><p keep>{9}</p><p keep>{31}</p>',
    '<div><a>{4}</a><a>{5}</a><a>{3}</a></div>',
]
