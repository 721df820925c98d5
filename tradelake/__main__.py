from tradelake.cli import main

main()
