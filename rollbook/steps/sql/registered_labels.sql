SELECT year, label FROM registered_people
