SELECT year, variable, code, caption FROM codebook_usage WHERE addresses > 0
