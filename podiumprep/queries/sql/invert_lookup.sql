-- uses: build_lookup
SELECT noc, team FROM build_lookup WHERE wins_inverse
