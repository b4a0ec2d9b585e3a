SELECT * EXCLUDE (year) FROM node_panel WHERE year = 2015
