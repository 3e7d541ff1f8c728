WITH given(color) AS (
  VALUES ('Harbor Mist'), ('Slate'), ('Nebula Teal'), ('Sunlit Rye'), ('slate'), ('Ochre Fog')
), old AS (SELECT DISTINCT color FROM color_options)
SELECT color, FALSE AS is_new FROM old
UNION ALL
SELECT DISTINCT color, TRUE FROM given WHERE color NOT IN (SELECT color FROM old)
