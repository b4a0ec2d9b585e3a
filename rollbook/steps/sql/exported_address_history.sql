SELECT * FROM address_spells
