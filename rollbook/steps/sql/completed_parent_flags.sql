SELECT label, coalesce(missing_mother, 0)::TINYINT AS missing_mother,
       coalesce(missing_father, 0)::TINYINT AS missing_father
FROM node_mapping LEFT JOIN stated_parent_flags USING (label)
