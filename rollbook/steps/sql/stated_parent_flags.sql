SELECT DISTINCT label, (mother_source <> 'R')::TINYINT AS missing_mother,
       (father_source <> 'R')::TINYINT AS missing_father
FROM register_parent_links
