SELECT * FROM node_panel
