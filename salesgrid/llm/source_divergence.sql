with docs as (
    select coalesce(lang, '') lang, coalesce(source, '') source, row_number() over () as doc,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
),
words as (
    select lang, source, doc, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from docs
),
kept as (
    select lang, term, count(*) as n from words group by all having count(distinct doc) >= 10
),
langs as (
    select lang, count(*) as v, sum(n) as total from kept group by all
),
grid as (
    select g.lang, g.source, k.term, k.n as lang_n, l.v, l.total as lang_total,
           (select count(*) from words w where w.lang = g.lang and w.source = g.source and w.term = k.term) as n
    from (select distinct lang, source from docs) g join kept k using (lang) join langs l using (lang)
),
shares as (
    select lang, source, term, n,
           1 + (1000000000 * (n + 2)::hugeint) // (sum(n) over (partition by lang, source) + 2 * v) as p,
           1 + (1000000000 * (lang_n + 2)::hugeint) // (lang_total + 2 * v) as q
    from grid
),
pairs as (
    select a.lang, a.source, 'pair' as part, b.source as item,
           coalesce((select sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p))
                     from shares x join shares y using (lang, term)
                     where x.lang = a.lang and x.source = a.source and y.source = b.source), 0) as value
    from (select distinct lang, source from docs) a join (select distinct lang, source from docs) b
         on a.lang = b.lang and a.source <> b.source
),
terms as (
    select lang, source, 'term' as part, term as item, ((p - q) * (p - q)) // (p + q) as value
    from shares where n > 0 and p > q
)
select lang, source, part, item, value::bigint as value,
       row_number() over (partition by lang, source, part order by value desc, encode(item))::int as rank
from (select * from pairs union all select * from terms)
qualify part = 'pair' or rank <= 10
