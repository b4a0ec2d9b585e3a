SELECT label, valid_from, valid_to, row_no AS spell_no FROM address_spells
