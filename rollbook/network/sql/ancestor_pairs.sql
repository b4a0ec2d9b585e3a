WITH RECURSIVE parents AS (
    SELECT DISTINCT source_label AS child, target_label AS parent
    FROM network_ties WHERE layer = 301 AND target_label IS NOT NULL
), lines(label, ancestor_label, generations) USING KEY (label, ancestor_label) AS (
    SELECT child, parent, 1 FROM parents
    UNION ALL
    (SELECT DISTINCT l.label, parent, l.generations + 1
     FROM lines l
     JOIN parents ON child = l.ancestor_label
     ANTI JOIN recurring.lines known ON known.label = l.label AND known.ancestor_label = parent)
)
SELECT * FROM lines WHERE label <> ancestor_label
