SELECT label, first_year, id FROM numbered_listings WHERE id < 5
