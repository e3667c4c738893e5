SELECT raison_sociale,
       translate(raison_sociale, accented, plain) AS folded,
       translate(translate(raison_sociale, 'ìòùúÿçđñšž', 'eioouycdns'), accented, plain)
           AS folded_legacy
FROM (
    SELECT DISTINCT raison_sociale,
           -- The accented letters, and below each the plain letter it folds to.
           'àáâãäåāăąçćčđèéêëēĕėęěìíîïĩīĭñńòóôõöōŏőšùúûüũūŭůÿýž' AS accented,
           'aaaaaaaaacccdeeeeeeeeeiiiiiiinnoooooooosuuuuuuuuyyz' AS plain
    FROM prepared_records
    WHERE raison_sociale IS NOT NULL
)
