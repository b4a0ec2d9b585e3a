WITH urls AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), sites(verdict, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), fitted AS (
    SELECT page_id, host, path,
           arg_max(site || prefix, length(site || prefix)) AS rule,
           arg_max(verdict, length(site || prefix)) AS site_verdict,
           coalesce(
               ['*' || w || '**' FOR w IN ['casino', 'poker', 'betting', 'viagra', 'porn', 'xxx']
                IF contains(host, w)][1],
               ['*[.-]' || w || '[.-]**' FOR w IN ['bet', 'bets', 'pills', 'loans']
                IF regexp_matches(host, '[.-]' || w || '[.-]')][1],
               IF(regexp_matches(host, '(?s)^([0-9].*\.){3}[0-9]'),
                  '[0-9]*.[0-9]*.[0-9]*.[0-9]**', NULL),
               ['**/' || w FOR w IN ['login', 'signup', 'cart', 'checkout']
                IF ends_with(path, '/' || w)][1],
               ['*/**.' || w FOR w IN ['exe', 'zip', 'iso', 'apk']
                IF ends_with(path, '.' || w)][1]) AS unwanted
    FROM urls LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY page_id, host, path
)
SELECT page_id, host, path, rule,
       coalesce(site_verdict, IF(unwanted IS NULL, 'allow', 'block')) AS verdict,
       IF(rule IS NULL, unwanted, NULL) AS pattern
FROM fitted
